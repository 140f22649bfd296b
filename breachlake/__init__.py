"""Security-breach exposure analytics on Apache Spark.

Wide CSV files are validated and normalized into a ten-table model, which is then audited, used for
reporting and kept up to date. Each package provides DataFrame functions and, in its ``jobs``
module, runnable jobs that take a SparkSession and a data directory.
"""

from breachlake.model import Model
from breachlake.session import build_session
from breachlake.sources.store import TableStore

__all__ = ["Model", "TableStore", "build_session"]
