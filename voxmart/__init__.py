"""A star-schema warehouse for customer feedback, built from Spark jobs.

`sources` reads feedback, `plans` stages and loads it, and `streaming` does so continuously.
`quality`, `reports`, `history` and `models` analyze the result. They build on `functions` (column
expressions), `operators` (generic DataFrame transformations), and `storage` and `runtime` (all file I/O).
"""

from voxmart.plans.etl import catch_up, run_etl
from voxmart.plans.load import load_warehouse
from voxmart.sources.records import Source, SourceMapping, SourceType
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging

__version__ = "0.1.0"

__all__ = [
    "Source",
    "SourceMapping",
    "SourceType",
    "Staging",
    "TableSet",
    "catch_up",
    "load_warehouse",
    "run_etl",
]
