"""gaugeworks: Spark jobs for environmental monitoring data.

Two families of jobs live here:

* a compliance roll-up that turns uploaded site CSV lines into typed records,
  city and national summaries, monthly trends, threshold breaches and rankings;
* a water-quality regression that builds features from satellite observations
  and yearly side tables, picks the best of three regressors per target group,
  then scores, evaluates and explains the winners.

Everything is expressed with DataFrames, Spark SQL functions and MLlib, so the
plans scale out with the cluster.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
