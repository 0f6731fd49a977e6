"""Reading the input tables and writing committed, versioned tables."""

from cancellens.sources.tables import read_seed, read_table, with_load_time
from cancellens.sources.store import CommittedTable

__all__ = ["CommittedTable", "read_seed", "read_table", "with_load_time"]
