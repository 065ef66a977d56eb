"""Model registry. Each model is a directory; ``model.json`` is written last as a commit marker."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from loadcast.errors import NoModelError
from loadcast.models.least_squares import LinearFit
from loadcast.session import run_concurrently
from loadcast.sources import files
from loadcast.sources.lake import Lake
from loadcast.sources.snapshots import STAMP_FORMAT, next_available_name

_METADATA_FILE = "model.json"
_SCALING_FILE = "scaling.json"
_TREES_DIR = "trees"
_ENSEMBLE_NAME = "ensemble"
_BEST_MODEL_PATTERN = re.compile(r"best_model_v(\d+)_.*")
