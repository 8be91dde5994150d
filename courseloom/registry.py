"""Registry of jobs by name: the public ``(spark, data_dir, ...)`` functions of the job modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from courseloom.plans.analytics import jobs as analytics
from courseloom.plans.documents import jobs as documents
from courseloom.plans.listings import delivered, stored, timing_log
from courseloom.plans.loading import jobs as loading
from courseloom.plans.maintenance import jobs as maintenance
from courseloom.plans.reports import jobs as reports
from courseloom.streaming import jobs as streaming

_MODULES = (
    loading,
    reports,
    documents,
    maintenance,
    analytics,
    streaming,
    delivered,
    stored,
    timing_log,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
