"""hammerline: vehicle-auction listing ETL as Spark DataFrame jobs.

Landed feed pages and listing documents from two auction sites are turned into
one clean, keyed ``listings`` table: discovery, eligibility screening, field
extraction and normalisation, validation, quarantine and keyed merges, in batch
or incrementally with Structured Streaming.
"""

from hammerline.config import Sites, DEFAULT_SITES, prepare_session

__all__ = ["Sites", "DEFAULT_SITES", "prepare_session"]
