"""Shop id aliases and shop city names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alias shop ids of one store, mapped to the id kept: 57->0, 58->1, 11->10, 40->39.
SHOP_ID_ALIASES = {57: 0, 58: 1, 11: 10, 40: 39}

# City-name fixes applied in this order after taking the first word of the name.
ONLINE_CITY_WORDS = ("Outbound", "Digital")
ONLINE_CITY = "Online"
NIZHNY_NOVGOROD_SHOPS = (34, 35)
NIZHNY_NOVGOROD = "Nizhny Novgorod"
SPB_WORD = "SPb"
ST_PETERSBURG = "St. Petersburg"


def remap_shop_id(shop_id: Column, aliases: dict[int, int] | None = None) -> Column:
    """Replace an alias shop id by the id kept for its store; applied once."""
    aliases = SHOP_ID_ALIASES if aliases is None else aliases
    expr = None
    for old, new in aliases.items():
        expr = (F.when(shop_id == old, F.lit(new).cast("long")) if expr is None
                else expr.when(shop_id == old, F.lit(new).cast("long")))
    return shop_id if expr is None else expr.otherwise(shop_id)


def shop_city(name: Column, shop_id: Column) -> Column:
    """City of a shop from its English name.

    The first space-separated word of the name, then, in order: online sellers
    become ``Online``, shops 34 and 35 ``Nizhny Novgorod`` and ``SPb``
    ``St. Petersburg``.  Comparisons are exact.
    """
    city = F.substring_index(name, " ", 1)
    city = F.when(city.isin(*ONLINE_CITY_WORDS), F.lit(ONLINE_CITY)).otherwise(city)
    city = F.when(shop_id.isin(*NIZHNY_NOVGOROD_SHOPS), F.lit(NIZHNY_NOVGOROD)).otherwise(city)
    return F.when(city == SPB_WORD, F.lit(ST_PETERSBURG)).otherwise(city)
