"""Jobs over a data folder: every public function here takes ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
