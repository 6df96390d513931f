"""silvertide: Spark jobs that turn landed ERP, CRM and marketing replicas into
conformed Silver tables for customer analytics.

Layers:
    Bronze  landed replicas, one row per landed version (sync time, delete flag)
    Silver  staging tables (one row per key, type 1) and history tables (type 2)
    Gold    masked reads of personal data for analysts

Sub-packages:
    functions   Column expressions (date parsing, email shape, masking)
    operators   DataFrame -> DataFrame building blocks (filters, dedup, merge,
                history, quality checks, governance)
    sources     reading and landing Bronze tables (scans, loads, change feeds)
    plans       runnable jobs: staging refreshes, histories, checks, pipelines
    streaming   Structured Streaming versions of the incremental jobs
"""

from silvertide.context import RunContext, utc

__all__ = ["RunContext", "utc"]
