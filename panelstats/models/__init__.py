"""Fit, evaluate, explain and persist regression models of player scoring."""

import sys

from pyspark import cloudpickle

from panelstats.functions import draws

# Pickle the array helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(draws)
