"""Turn web access logs into analytics hits with Spark, and analyse both."""

import sys

from pyspark import cloudpickle

from hitmill.delivery.transport import Tracker, Transport
from hitmill.plans.importing import ImportFailed, ImportReport, run_import
from hitmill.rules import RuleSet
from hitmill.session import build_session
from hitmill.settings import ImportSettings, load_settings

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ImportFailed",
    "ImportReport",
    "ImportSettings",
    "RuleSet",
    "Tracker",
    "Transport",
    "build_session",
    "load_settings",
    "run_import",
]
