"""Shop, item and category dimensions, and the enriched daily fact.

Dimensions are small lists (shops and categories are fixed in size; items grow
with the catalogue).  Joins to them are left joins keyed on one id; Spark's
size-based planning broadcasts them when their measured size allows and falls
back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salecast.functions import categories as cat
from salecast.functions import shops
from salecast.operators.cleaning import CLEAN_CTES


def shop_city(shops_raw: DataFrame) -> DataFrame:
    """Shops under canonical names with the city derived from the English name."""
    return shops_raw.select(
        F.col("sid").alias("shop_id"),
        F.col("en_sname").alias("shop_name"),
        F.col("sname").alias("shop_name_ru"),
        shops.shop_city(F.col("en_sname"), F.col("sid")).alias("city"),
    )


def item_dimension(items_raw: DataFrame) -> DataFrame:
    """Items under canonical names; values unchanged."""
    return items_raw.select(
        F.col("it_id").alias("item_id"),
        F.col("itc_id").alias("item_category_id"),
        F.col("en_it_name").alias("item_name"),
        F.col("it_name").alias("item_name_ru"),
    )


def _lowered(categories_raw: DataFrame) -> DataFrame:
    return categories_raw.select(F.col("itc_id").alias("category_id"),
                                 F.lower(F.col("en_itc_name")).alias("category"))


def category_keyword_flags(categories_raw: DataFrame) -> DataFrame:
    """Lower-cased category name and a 0/1 flag per keyword."""
    low = _lowered(categories_raw)
    flags = cat.keyword_flags(F.col("category"))
    return low.select("category_id", "category",
                      *[expr.alias(name) for name, expr in flags.items()])


def category_rollup(categories_raw: DataFrame) -> DataFrame:
    """The eleven category group flags after the id overrides."""
    low = _lowered(categories_raw)
    groups = cat.rollup_flags(cat.keyword_flags(F.col("category")), F.col("category_id"))
    return low.select("category_id", *[expr.alias(name) for name, expr in groups.items()])


def category_label(categories_raw: DataFrame) -> DataFrame:
    """One label per category from the weighted group flags, and the flag count."""
    groups = category_rollup(categories_raw)
    flags = {name: F.col(name) for name in groups.columns if name != "category_id"}
    code = cat.label_code(flags)
    return groups.select(
        "category_id",
        code.alias("category_nid"),
        cat.flag_count(flags).alias("flag_count"),
        cat.label_of_code(code).alias("category"),
    )


def category_multilabel(categories_raw: DataFrame) -> DataFrame:
    """Exploration variant: ten group flags, any number set."""
    low = _lowered(categories_raw)
    flags = cat.multilabel_flags(
        cat.keyword_flags(F.col("category"), [k for k in cat.KEYWORDS if k != "delivery"]),
        F.col("category_id"))
    return low.select("category_id", "category",
                      *[expr.alias(name) for name, expr in flags.items()])


def category_one_hot(categories_raw: DataFrame) -> DataFrame:
    """One 0/1 indicator column per label."""
    labels = category_label(categories_raw)
    return labels.select("category_id", *[
        F.coalesce((F.col("category") == name).cast("int"), F.lit(0))
        .alias("category_" + cat.flag_name(name)) for name in cat.LABELS])


def item_category_lookup(items_raw: DataFrame, categories_raw: DataFrame) -> DataFrame:
    """Every catalogue item with its category id and label (NULL if none)."""
    labels = category_label(categories_raw).select(
        F.col("category_id").alias("itc_id"), "category")
    return (items_raw.select("it_id", "en_it_name", "itc_id")
            .join(labels, "itc_id", "left")
            .select(F.col("it_id").alias("item_id"), F.col("en_it_name").alias("item_name"),
                    F.col("itc_id").alias("category_id"), "category"))


def enrich_sales(clean: DataFrame, items_raw: DataFrame, shops_raw: DataFrame,
                 categories_raw: DataFrame) -> DataFrame:
    """Clean daily lines with item, category and shop attributes.

    Attributes are matched on the shop id as sent; the alias ids are merged
    afterwards.  Unmatched attributes are NULL and no line is dropped.
    """
    lookup = item_category_lookup(items_raw, categories_raw)
    shop_attrs = shop_city(shops_raw).select("shop_id", "shop_name", "city")
    enriched = (clean.join(lookup, "item_id", "left")
                .join(shop_attrs, "shop_id", "left"))
    return enriched.select(
        "sale_date", "date_block_num",
        shops.remap_shop_id(F.col("shop_id")).alias("shop_id"),
        "item_id", "item_price", "item_cnt_day", "received_at",
        "item_name", "category_id", "category", "shop_name", "city")


def sorted_shop_names(shops_raw: DataFrame) -> DataFrame:
    """Shop names in code-point order with their 1-based position.

    A single global order is the point of this listing; it covers the fixed
    shop list only.
    """
    order = Window.orderBy(F.col("en_sname").asc_nulls_last(), F.col("sid"))
    return shops_raw.select(F.row_number().over(order).cast("int").alias("position"),
                            F.col("sid").alias("shop_id"),
                            F.col("en_sname").alias("shop_name"))


def duplicate_shop_candidates(shops_raw: DataFrame) -> DataFrame:
    """Pairs of shops whose normalised names are prefixes of one another.

    The key keeps only Unicode letters and digits, lower-cased.  Pairs are
    found with an equi-join on the key's first character, so only names that
    can be prefixes of each other are ever compared.
    """
    keyed = (shops_raw
             .select("sid", "en_sname",
                     F.regexp_replace(F.lower(F.col("en_sname")), r"[^\p{L}\p{N}]", "")
                     .alias("key"))
             .where(F.col("key").isNotNull() & (F.length("key") > 0))
             .withColumn("head", F.substring("key", 1, 1)))
    a = keyed.select(*[F.col(c).alias(c + "_a") for c in keyed.columns])
    b = keyed.select(*[F.col(c).alias(c + "_b") for c in keyed.columns])
    shorter_first = ((F.length("key_a") < F.length("key_b"))
                     | ((F.col("key_a") == F.col("key_b")) & (F.col("sid_a") < F.col("sid_b"))))
    pairs = (a.join(b, a.head_a == b.head_b)
             .where(F.col("key_b").startswith(F.col("key_a")) & shorter_first))
    return pairs.select(F.col("sid_a").alias("shop_a"), F.col("sid_b").alias("shop_b"),
                        F.col("en_sname_a").alias("name_a"),
                        F.col("en_sname_b").alias("name_b"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables ``categories``, ``item_catalog`` and
# ``shops``.  ``CATEGORY_CTES`` defines cat_flags, cat_groups and cat_labels;
# ``ITEM_LABEL_CTE`` (after it) defines item_labels.

def _flag_sql(keywords) -> str:
    return ",\n         ".join(
        f"coalesce(CAST(contains(category, '{k}') AS INTEGER), 0) AS {cat.flag_name(k)}"
        for k in keywords)


_LABEL_CASE = "CASE category_nid " + " ".join(
    f"WHEN {i} THEN '{name}'" for i, name in enumerate(cat.LABELS, start=1)) + " END"
_NID_SUM = " + ".join(f"{cat.flag_name(name)} * {i}" for i, name in enumerate(cat.LABELS, start=1))
_FLAG_SUM = " + ".join(cat.flag_name(name) for name in cat.LABELS)

CATEGORY_CTES = f"""
cat_flags AS (
  SELECT category_id, category,
         {_flag_sql(cat.KEYWORDS)}
  FROM (SELECT itc_id AS category_id, lower(en_itc_name) AS category FROM categories)),
cat_groups AS (
  SELECT category_id,
         CASE WHEN category_id = 32 THEN 0 ELSE music END AS music,
         book, gifts,
         CASE WHEN category_id = 32 THEN 0 ELSE movie END AS movie,
         payment_cards,
         least(programs + software + office, 1) AS programs,
         tickets, delivery,
         CASE WHEN category_id IN (32, 35) THEN 0
              ELSE greatest(least(game + ps + xbox - 2 * accessories - 2 * consoles, 1), 0)
         END AS games,
         least(accessories + consoles, 1) AS game_accessories,
         CASE WHEN category_id IN (0, 81, 82, 83) THEN 1 ELSE 0 END AS electronic_accessories
  FROM cat_flags),
cat_labels AS (
  SELECT category_id, category_nid, flag_count, {_LABEL_CASE} AS category
  FROM (SELECT category_id, CAST({_NID_SUM} AS INTEGER) AS category_nid,
               CAST({_FLAG_SUM} AS INTEGER) AS flag_count FROM cat_groups))"""

ITEM_LABEL_CTE = """
item_labels AS (
  SELECT i.it_id AS item_id, i.en_it_name AS item_name, i.itc_id AS category_id, l.category
  FROM item_catalog i LEFT JOIN cat_labels l ON i.itc_id = l.category_id)"""

SHOP_CITY_CTE = """
shop_cities AS (
  SELECT sid AS shop_id, en_sname AS shop_name, sname AS shop_name_ru,
         CASE WHEN sid IN (34, 35) THEN 'Nizhny Novgorod'
              WHEN split_part(en_sname, ' ', 1) IN ('Outbound', 'Digital') THEN 'Online'
              WHEN split_part(en_sname, ' ', 1) = 'SPb' THEN 'St. Petersburg'
              ELSE split_part(en_sname, ' ', 1) END AS city
  FROM shops)"""

SHOP_CITY_SQL = "WITH " + SHOP_CITY_CTE + """
SELECT shop_id, shop_name, shop_name_ru, city FROM shop_cities"""

ITEM_DIMENSION_SQL = """
SELECT it_id AS item_id, itc_id AS item_category_id, en_it_name AS item_name,
       it_name AS item_name_ru
FROM item_catalog"""

CATEGORY_KEYWORD_FLAGS_SQL = "WITH " + CATEGORY_CTES + """
SELECT * FROM cat_flags"""

CATEGORY_ROLLUP_SQL = "WITH " + CATEGORY_CTES + """
SELECT * FROM cat_groups"""

CATEGORY_LABEL_SQL = "WITH " + CATEGORY_CTES + """
SELECT category_id, category_nid, flag_count, category FROM cat_labels"""

CATEGORY_MULTILABEL_SQL = f"""
WITH f AS (
  SELECT category_id, category,
         {_flag_sql([k for k in cat.KEYWORDS if k != 'delivery'])}
  FROM (SELECT itc_id AS category_id, lower(en_itc_name) AS category FROM categories))
SELECT category_id, category,
       CASE WHEN category_id = 32 THEN 0 ELSE music END AS music,
       book, gifts,
       CASE WHEN category_id = 32 THEN 0 ELSE movie END AS movie,
       payment_cards,
       least(programs + software + office, 1) AS programs,
       least(accessories + consoles, 1) AS accessories,
       tickets,
       CASE WHEN category_id IN (32, 35) THEN 0 ELSE least(game + ps + xbox, 1) END AS games,
       CASE WHEN category_id IN (0, 8, 81, 82, 83) THEN 1 ELSE 0 END AS others
FROM f"""

CATEGORY_ONE_HOT_SQL = "WITH " + CATEGORY_CTES + "\nSELECT category_id, " + ", ".join(
    f"CAST(coalesce(category = '{name}', false) AS INTEGER) AS category_{cat.flag_name(name)}"
    for name in cat.LABELS) + " FROM cat_labels"

ITEM_CATEGORY_LOOKUP_SQL = "WITH " + CATEGORY_CTES + "," + ITEM_LABEL_CTE + """
SELECT item_id, item_name, category_id, category FROM item_labels"""

SORTED_SHOP_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY en_sname COLLATE "binary" ASC NULLS LAST, sid)
            AS INTEGER) AS position,
       sid AS shop_id, en_sname AS shop_name
FROM shops"""

DUPLICATE_SHOP_CANDIDATES_SQL = r"""
WITH k AS (
  SELECT sid, en_sname, regexp_replace(lower(en_sname), '[^\p{L}\p{N}]', '', 'g') AS key
  FROM shops)
SELECT a.sid AS shop_a, b.sid AS shop_b, a.en_sname AS name_a, b.en_sname AS name_b
FROM k a JOIN k b ON starts_with(b.key, a.key)
WHERE a.key IS NOT NULL AND length(a.key) > 0 AND b.key IS NOT NULL AND length(b.key) > 0
  AND (length(a.key) < length(b.key) OR (a.key = b.key AND a.sid < b.sid))"""

ENRICHED_SALES_CTE = """
enriched_sales AS (
  SELECT c.sale_date, c.date_block_num,
         CASE c.shop_id WHEN 57 THEN 0 WHEN 58 THEN 1 WHEN 11 THEN 10 WHEN 40 THEN 39
                        ELSE c.shop_id END AS shop_id,
         c.item_id, c.item_price, c.item_cnt_day, c.received_at,
         il.item_name, il.category_id, il.category, sc.shop_name, sc.city
  FROM clean_rows c
  LEFT JOIN item_labels il ON c.item_id = il.item_id
  LEFT JOIN shop_cities sc ON c.shop_id = sc.shop_id)"""

ENRICHED_SALES_CTES = (CLEAN_CTES + "," + CATEGORY_CTES + "," + ITEM_LABEL_CTE + ","
                       + SHOP_CITY_CTE + "," + ENRICHED_SALES_CTE)

ENRICH_SALES_SQL = "WITH " + ENRICHED_SALES_CTES + "\nSELECT * FROM enriched_sales"
