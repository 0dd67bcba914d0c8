"""billrun: a Spark-native monthly invoice billing job.

The package turns an ERP invoice export, the buyer's site list, co-located
sites and purchase-order (PO) workbooks into a validated upload table for the
buyer's portal, and reconciles it with what the portal received.

Layout:

* ``functions``  - column expressions: money and date parsing, predicates,
  site keys and labels.
* ``operators``  - reusable DataFrame operators: group merge, global dense
  numbering, set comparison, lookups with fallback.
* ``sources``    - reading the input tables, PO workbook decode and export,
  and partitioned table writes.
* ``plans``      - the billing stages (eligibility, budget, submission,
  reconciliation), their strict variants and the monthly runs.
* ``streaming``  - incremental eligibility over arriving export files.
"""

from billrun.config import BillingConfig

__all__ = ["BillingConfig"]
