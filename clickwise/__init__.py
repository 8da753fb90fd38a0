"""clickwise: click-stream activity analytics on Spark DataFrames and Structured Streaming.

The library turns raw JSON web-click logs (or typed click tables) into per-account
sliding-window activity counts, splits accounts into high- and low-activity groups,
writes minute-bucketed text reports, and adds the surrounding data work a click
pipeline needs: validation and quarantine, de-duplication, delivery monitoring,
lateness replay, traffic breakdowns, sketches and account-behaviour models.

Every function takes and returns DataFrames (or runs a Spark job) so that Catalyst
plans the work. Only small results reach the driver, such as totals, host names and models.
"""

import sys

from pyspark import cloudpickle

from clickwise.settings import DEFAULTS, ActivitySettings

# Functions run inside Python workers (pandas map functions, stateful stream handlers)
# are shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["ActivitySettings", "DEFAULTS"]
