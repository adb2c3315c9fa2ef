"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the ``documents`` table. Nothing outside this
package imports it.
"""
