"""How the tables of the language parser travel to Python processes."""

import pickle

import pyarrow as pa

from gaugeworks.llm import language_id


def test_parser_is_sent_packed_and_works_the_same():
    texts = {"en": ["the cat sat on the mat and the dog", "a dog and the cat ran over there"],
             "de": ["der hund und die katze sind da", "die katze und der hund laufen"]}
    parser = language_id._parser(texts, 40_000)
    sent = pickle.dumps(parser)
    assert len(sent) < (parser.table.nbytes + parser.alphabet.nbytes) / 10
    some = pa.array(["the dog", "der hund", "42", None])
    assert pickle.loads(sent).predict(some) == parser.predict(some)
