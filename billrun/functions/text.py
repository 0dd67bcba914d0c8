"""Site codes, PO line sites and composite labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billrun.functions.money import strip_edges


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_key(c: Column | str, width: int = 4) -> Column:
    """The first ``width`` characters of a site code (case-sensitive); null stays null.

    Annex sites such as ``ABC1X`` share the key ``ABC1`` with their main site,
    which is how PO lines written for the main site are found.
    """
    return F.substring(_col(c), 1, width)


def leading_site(c: Column | str) -> Column:
    """Site named at the start of a PO line description.

    Text before the first ``-``, stripped, then before the first space,
    stripped again: ``ABC1\\t- Janitorial`` and ``ABC1 North-wing`` give
    ``ABC1``; ``-x`` gives the empty text.
    """
    head = strip_edges(F.substring_index(_col(c), "-", 1))
    return strip_edges(F.substring_index(head, " ", 1))


def site_po_label(site: Column | str, po: Column | str) -> Column:
    """``SITE - PO``, the label a consolidated invoice is filed under; null if either is null."""
    return F.concat(_col(site), F.lit(" - "), _col(po))


def po_from_file_name(c: Column | str) -> Column:
    """PO number of a workbook: its file name without the final ``.xlsx``."""
    return F.regexp_replace(_col(c), r"\.xlsx$", "")
