"""Retail ledger: point-of-sale data turned into accounting documents with Spark.

Every step is a DataFrame transformation built from Spark's own functions.  Jobs in
:mod:`retail_ledger.plans` read the state and snapshot tables from a folder and return
the DataFrame a step produces; the operators they compose live in
:mod:`retail_ledger.operators`.
"""

from retail_ledger.config import Config

__all__ = ["Config"]
