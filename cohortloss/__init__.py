"""cohortloss: loan-cohort credit-loss analytics on Spark DataFrames.

The package measures how charge-offs build up with loan age for each
origination cohort (vintage) and credit-score band, fits loss curves for many
segments at once, and projects losses for planned originations under band
mixes and stress scenarios.  Every operator is a function from DataFrames to a
DataFrame; nothing is collected to the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas UDFs, grouped fits) carry this package's code with them,
# so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
