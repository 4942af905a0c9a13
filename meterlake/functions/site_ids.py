"""Site id formatting. The register zero-pads site numbers to 8 digits; the live feed does not."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.columns import ColumnOrName, as_column

# Canonical id format used by the register, e.g. SITE_00000417.
PREFIX = "SITE_"
DIGITS = 8


def _format_padded_id(digits: Column) -> Column:
    return F.concat(
        F.lit(PREFIX), F.lpad(digits, F.greatest(F.length(digits), F.lit(DIGITS)), "0")
    )


def format_site_id(number: ColumnOrName) -> Column:
    """Format a site number as a canonical id without truncating it. Return null if negative."""
    number = as_column(number)
    return F.when(number >= 0, _format_padded_id(number.cast("string")))


def canonical_site_id(site_id: ColumnOrName) -> Column:
    """Zero-pad ids like ``SITE_417`` to match the register's join key. Other text is unchanged."""
    site_id = as_column(site_id)
    well_formed = site_id.rlike(rf"\A{PREFIX}[0-9]{{1,{DIGITS}}}\z")
    digits = F.substring(site_id, len(PREFIX) + 1, DIGITS)
    return F.when(well_formed, _format_padded_id(digits)).otherwise(site_id)


def bucket_site_id(counter: ColumnOrName, modulus: int = 500_000) -> Column:
    """Map a counter to one of ``modulus`` unpadded ids to keep streaming state bounded."""
    return F.concat(F.lit(PREFIX), F.pmod(counter, F.lit(modulus)).cast("string"))
