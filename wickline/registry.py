"""Query registry: every public function in the ``queries`` modules. Each takes (spark, data_dir)."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wickline.analytics import queries as analytics
from wickline.learning import queries as learning
from wickline.models import queries as models
from wickline.plans import queries as plans
from wickline.quality import queries as quality
from wickline.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, models, quality, analytics, learning, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
