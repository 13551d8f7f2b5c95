"""Questions that buyers and planners ask of the sales feed.

Which items sell together, what holidays and prices do to demand, where stock may have
run out, and what to expect of items without any history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salecast.operators.cleaning import CLEAN_CTES
from salecast.operators.dimensions import CATEGORY_CTES, ITEM_LABEL_CTE
from salecast.operators.panel import PANEL_CTES

# Two items belong together if both sell on at least one in so many of the month's shop-days.
RARE_PAIR = 100
PARTNERS = 10
# Items of a month whose pairs are counted together, shop-days multiplied at a time, and items ranked at a time.
BLOCK_ITEMS = 4000
PLACES = 4096
STRIP = 500
# A gap is unusual if it is more than this many times as long as the pair's median gap.
LONG_GAP = 5
MIN_GAPS = 5
WEEKS_AROUND = (-4, -3, -2, -1, 1, 2, 3, 4)


def _labels(item_labels: DataFrame) -> DataFrame:
    """One category label per item."""
    return item_labels.groupBy("item_id").agg(F.min("category").alias("category"))


def _labelled(rows: DataFrame, item_labels: DataFrame) -> DataFrame:
    """Rows with their item's category label, 'unknown' if it has none."""
    return (rows.join(_labels(item_labels), "item_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("unknown"))))


def _closest(together: np.ndarray, items: pa.Table, partners: pa.Table, shop_days: int) -> Iterator[pa.RecordBatch]:
    """Each item's closest partners among these; ``together`` has a row per item, a column per partner."""
    (ids, item_days), (partner_ids, days) = (
        [t[c].to_numpy() for c in ("item_id", "item_days")] for t in (items, partners))
    month = items["date_block_num"].to_numpy()
    for start in range(0, len(ids), STRIP):
        part = together[start:start + STRIP]
        row, column = np.nonzero((part * RARE_PAIR >= shop_days) & (ids[start:start + STRIP, None] != partner_ids))
        n = part[row, column].astype(np.int64)
        order = np.lexsort((partner_ids[column], -n, -n / days[column], row))
        row, column, n = row[order], column[order], n[order]
        near = np.arange(len(row)) - np.searchsorted(row, row) < PARTNERS
        row, column = row[near] + start, column[near]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (month[row], ids[row], partner_ids[column], np.full(len(row), shop_days),
                                   item_days[row], days[column], n[near])],
            names=["date_block_num", "item_id", "partner_id", "shop_days", "item_days", "partner_days", "together_days"])


def _block_pairs(cell: pa.Table) -> pa.Table:
    """The closest partners in each other's block for the items of one or two blocks of a month.

    The days that items share are the product of two tables of zeros and ones, items by shop-days.
    """
    blocks = [cell.filter(pc.equal(cell["block"], cell[side][0])) for side in ("first", "second")]
    places = [(np.repeat(np.arange(len(b)), pc.list_value_length(b["places"]).to_numpy()),
               pc.list_flatten(b["places"]).to_numpy()) for b in blocks]
    shop_days = cell["shop_days"][0].as_py()
    together = np.zeros([len(b) for b in blocks], np.float32)  # exact, as counts are far below 2 ** 24
    for start in range(0, shop_days, PLACES):
        sold = []
        for block, (item, place) in zip(blocks, places):
            here = (place >= start) & (place < start + PLACES)
            table = np.zeros((len(block), min(PLACES, shop_days - start)), np.float32)
            table[item[here], place[here] - start] = 1
            sold.append(table)
        together += sold[0] @ sold[1].T
    found = list(_closest(together, *blocks, shop_days))
    if cell["first"][0] != cell["second"][0]:
        found += _closest(together.T, *reversed(blocks), shop_days)
    return pa.Table.from_batches(found)


def basket_pairs(clean_remapped: DataFrame) -> DataFrame:
    """Per month and item the ten partners it sells with most beyond chance (lift).

    Items too rare to reach the threshold with anyone are dropped before items are
    paired.  The others are dealt to blocks, and a task counts all pairs of two blocks
    at once.  It passes on the closest partners only, so the shuffles carry items
    and their shop-days, never all pairs.
    """
    month, day = ["date_block_num"], ["date_block_num", "shop_id", "sale_date"]
    sold = clean_remapped.where("item_cnt_day > 0").select(*day, "item_id").distinct()
    days = sold.select(*day).distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy(*month).orderBy("shop_id", "sale_date")) - 1)
    shop_days = days.groupBy(*month).agg(F.count(F.lit(1)).alias("shop_days"))
    items = (sold.join(days, day, "left").groupBy(*month, "item_id")
             .agg(F.count(F.lit(1)).alias("item_days"), F.collect_list("place").alias("places"))
             .join(F.broadcast(shop_days), month)  # one row per month
             .where(F.col("item_days") * RARE_PAIR >= F.col("shop_days"))
             .where(F.col("item_id").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK))
    blocks = items.groupBy(*month).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ITEMS).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    both = (items.join(F.broadcast(blocks), month)
            .withColumn("block", F.pmod(F.xxhash64("item_id"), "blocks")).withColumn("other", other)
            .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
            .drop("blocks", "other").groupBy(*month, "first", "second")
            .applyInArrow(_block_pairs, "date_block_num int, item_id long, partner_id long, shop_days long, "
                                        "item_days long, partner_days long, together_days long"))
    # For one item and month, lift grows with this share; equal fractions are equal doubles.
    share = F.col("together_days") / F.col("partner_days")
    best = Window.partitionBy(*month, "item_id").orderBy(share.desc(), F.desc("together_days"), "partner_id")
    return (both.withColumn("partner_rank", F.row_number().over(best)).where(F.col("partner_rank") <= PARTNERS)
            .select(*month, "item_id", "partner_id", "partner_rank", "shop_days", "item_days", "partner_days",
                    "together_days", (F.col("together_days") * F.col("shop_days")
                                      / (F.col("item_days") * F.col("partner_days"))).alias("lift")))


def holiday_uplift(clean: DataFrame, item_labels: DataFrame, holidays_raw: DataFrame) -> DataFrame:
    """Units per holiday name and category, beside what the same weekday sells in the weeks around.

    Sales are reduced to one row per day and category first.  Days without a sale count as 0,
    other holidays are no yardstick, and a date without any ordinary day around is left out.
    """
    sold = clean.where("item_cnt_day > 0")
    per_item = sold.groupBy("item_id", "sale_date").agg(F.sum("item_cnt_day").alias("units"))
    daily = _labelled(per_item, item_labels).groupBy("category", "sale_date").agg(F.sum("units").alias("units"))
    span = daily.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"),
                     F.collect_set("category").alias("categories"))  # labels are a fixed list
    named = holidays_raw.select("h_name", F.col("date").cast("date").alias("holiday")).where("holiday IS NOT NULL")
    dates = named.select(F.col("holiday").alias("sale_date")).distinct()

    within = F.col("sale_date").between(F.col("first"), F.col("last"))
    around = (named.select("holiday").distinct().select("holiday", F.explode(F.array(
        *[F.date_add("holiday", 7 * week) for week in WEEKS_AROUND])).alias("sale_date"))
        .join(dates, "sale_date", "left_anti").join(F.broadcast(span), within)  # span is a single row
        .groupBy("holiday").agg(F.collect_list("sale_date").alias("usual_days")))
    weighted = (named.distinct().join(around, "holiday")
                .join(F.broadcast(span), F.col("holiday").between(F.col("first"), F.col("last")))
                .select("h_name", F.explode("categories").alias("category"), "holiday", "usual_days")
                .select("h_name", "category", F.inline(F.concat(
                    F.array(F.struct(F.col("holiday").alias("sale_date"), F.lit(1).alias("here"),
                                     F.lit(None).cast("int").alias("usual"))),
                    F.transform("usual_days", lambda d: F.struct(
                        d.alias("sale_date"), F.lit(0).alias("here"), F.size("usual_days").alias("usual")))))))
    units = F.coalesce("units", F.lit(0.0))
    return (weighted.join(daily, ["category", "sale_date"], "left").groupBy("h_name", "category").agg(
        F.sum("here").alias("days"), F.sum(units * F.col("here")).alias("units"),
        F.sum(F.coalesce(units / F.col("usual"), F.lit(0.0))).alias("expected_units"))
        .withColumn("uplift", F.try_divide("units", "expected_units")))


def price_elasticity(price_changes: DataFrame, item_labels: DataFrame) -> DataFrame:
    """Slope of log units against log price per category, month by month so that season drops out.

    Each category and month is reduced to its counts and (co)variances, which add up to the
    category's slope and its standard error; no group is gathered.
    """
    ratio = F.col("price") / F.col("previous_price")
    events = price_changes.where(
        "previous_month = date_block_num - 1 AND price > 0 AND previous_price > 0 AND units > 0 AND previous_units > 0")
    events = _labelled(events, item_labels).select(
        "category", "date_block_num", ratio.alias("ratio"), (F.col("price") != F.col("previous_price")).alias("changed"),
        F.log(ratio).alias("x"), F.log(F.col("units") / F.col("previous_units")).alias("y"))
    n = F.count(F.lit(1))
    varied = F.min("ratio") < F.max("ratio")

    def total(part: Column) -> Column:
        return F.when(varied, part * n).otherwise(0.0)

    months = events.groupBy("category", "date_block_num").agg(
        n.alias("events"), F.count_if("changed").alias("price_changes"), total(F.var_pop("x")).alias("xx"),
        total(F.covar_pop("x", "y")).alias("xy"), (F.var_pop("y") * n).alias("yy"))
    slope = F.try_divide("xy", "xx")
    freedom = F.col("events") - F.col("months") - 1
    rest = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    return (months.groupBy("category").agg(
        n.alias("months"), *[F.sum(c).alias(c) for c in ("events", "price_changes", "xx", "xy", "yy")])
        .select("category", "events", "price_changes", slope.alias("elasticity"),
                F.when(slope.isNotNull() & (freedom >= 1), F.sqrt(rest / freedom / F.col("xx"))).alias("standard_error")))


def stockout_gaps(clean_remapped: DataFrame) -> DataFrame:
    """Gaps between a pair's sale days that are over five times as long as usual.

    Length counts the shop's open days.  Stock was probably missing if other shops went on
    selling the item at half their earlier rate or more.  Windows run over distinct days, so a
    pair or shop costs its days, not its lines; only the few long gaps meet the item's days.
    """
    sold = (clean_remapped.where("item_cnt_day > 0").groupBy("shop_id", "item_id", "sale_date")
            .agg(F.sum("item_cnt_day").alias("units")))
    shop = Window.partitionBy("shop_id")
    open_days = sold.select("shop_id", "sale_date").distinct().withColumns({
        "day": F.row_number().over(shop.orderBy("sale_date")), "days": F.count(F.lit(1)).over(shop),
        "last_open": F.max("sale_date").over(shop)})
    pair = Window.partitionBy("shop_id", "item_id")
    following = pair.orderBy("sale_date")
    gaps = (sold.drop("units").join(open_days, ["shop_id", "sale_date"])
            .withColumns({"next_sale": F.lead("sale_date").over(following), "next_day": F.lead("day").over(following)})
            .withColumn("gap_days", F.coalesce("next_day", "days") - F.col("day")))
    closed = F.when(F.col("next_day").isNotNull(), F.col("gap_days"))
    gaps = (gaps.withColumns({"gap_days": F.col("gap_days").cast("int"), "usual_gap": F.median(closed).over(pair),
                              "closed_gaps": F.count(closed).over(pair)})
            .where((F.col("closed_gaps") >= MIN_GAPS) & (F.col("gap_days") > LONG_GAP * F.col("usual_gap")))
            .select("shop_id", "item_id", F.col("sale_date").alias("last_sale"), "next_sale", "gap_days", "usual_gap",
                    F.coalesce(F.date_sub("next_sale", 1), "last_open").alias("until")))
    length = F.datediff("until", "last_sale")
    # A day's units by shop: as many entries as shops at most.
    by_day = sold.groupBy("item_id", "sale_date").agg(
        F.sum("units").alias("units"), F.map_from_entries(F.collect_list(F.struct("shop_id", "units"))).alias("by_shop"))
    near = gaps.select("item_id", "shop_id", "last_sale", "until").join(by_day, "item_id").where(
        F.col("sale_date").between(F.date_sub("last_sale", length - 1), F.col("until")))
    others = F.col("units") - F.coalesce(F.col("by_shop")[F.col("shop_id")], F.lit(0.0))
    after = F.col("sale_date") > F.col("last_sale")
    elsewhere = near.groupBy("shop_id", "item_id", "last_sale").agg(
        F.sum(F.when(after, others)).alias("other_units"), F.sum(F.when(~after, others)).alias("earlier_units"))
    other, earlier = (F.coalesce(c, F.lit(0.0)) for c in ("other_units", "earlier_units"))
    return gaps.join(elsewhere, ["shop_id", "item_id", "last_sale"], "left").select(
        "shop_id", "item_id", "last_sale", "next_sale", "gap_days", "usual_gap", other.alias("other_units"),
        earlier.alias("earlier_units"), ((other > 0) & (2 * other >= earlier)).alias("missing_stock"))


def new_item_forecast(pair_keys: DataFrame, monthly: DataFrame, panel: DataFrame,
                      item_labels: DataFrame) -> DataFrame:
    """Mean first-month units of earlier newcomers for each requested item without any history.

    The newcomers are those of the same category in the same shop or, if there were none,
    in all shops, or else all.  Items of the very first month may be older and don't count.
    """
    first = monthly.groupBy("item_id").agg(F.min("date_block_num").alias("date_block_num"))
    launches = panel.join(first.where("date_block_num > 0"), ["item_id", "date_block_num"], "left_semi")
    # One pass gives all three levels: at most shops x labels entries.
    level = F.concat_ws("|", "category", "shop_id")
    starts = (launches.rollup("category", "shop_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.avg("item_cnt_M_sum").alias("units"))
              .agg(F.map_from_entries(F.collect_list(F.struct(level, F.struct("rows", "units")))).alias("starts")))

    def start(basis: str, key: Column) -> Column:
        found = F.try_element_at("starts", key)
        return F.when(found.isNotNull(), F.struct(F.lit(basis).alias("basis"), found.rows.alias("rows"),
                                                  found.units.alias("units")))

    wanted = _labelled(pair_keys.select("ID", "shop_id", "item_id").join(first, "item_id", "left_anti"), item_labels)
    return (wanted.crossJoin(F.broadcast(starts))  # a single row
            .withColumn("start", F.coalesce(start("shop", level), start("category", F.col("category")),
                                            start("all", F.lit(""))))
            .select("ID", "shop_id", "item_id", "category", F.coalesce("start.basis", F.lit("all")).alias("basis"),
                    F.coalesce("start.rows", F.lit(0)).alias("launch_rows"), F.col("start.units").alias("item_cnt_month")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_LABEL_CTES = CATEGORY_CTES + "," + ITEM_LABEL_CTE + """,
labels AS (SELECT item_id, min(category) AS category FROM item_labels GROUP BY item_id)"""

BASKET_PAIRS_SQL = "WITH " + CLEAN_CTES + f""",
s AS (SELECT DISTINCT date_block_num AS m, shop_id, sale_date, item_id FROM clean_remapped WHERE item_cnt_day > 0),
d AS (SELECT m, count(*) AS shop_days FROM (SELECT DISTINCT m, shop_id, sale_date FROM s) GROUP BY m),
i AS (SELECT m, item_id, count(*) AS days FROM s GROUP BY m, item_id),
p AS (SELECT a.m, a.item_id, b.item_id AS partner_id, count(*) AS together
      FROM s a JOIN s b ON a.m = b.m AND a.shop_id = b.shop_id AND a.sale_date = b.sale_date
                       AND a.item_id <> b.item_id
      GROUP BY ALL)
SELECT p.m AS date_block_num, p.item_id, p.partner_id,
       CAST(row_number() OVER (PARTITION BY p.m, p.item_id ORDER BY together / y.days DESC, together DESC,
                               p.partner_id) AS INTEGER) AS partner_rank,
       shop_days, x.days AS item_days, y.days AS partner_days, together AS together_days,
       together * shop_days / (x.days * y.days) AS lift
FROM p JOIN d ON p.m = d.m JOIN i x ON p.m = x.m AND p.item_id = x.item_id
JOIN i y ON p.m = y.m AND p.partner_id = y.item_id
WHERE together * {RARE_PAIR} >= shop_days QUALIFY partner_rank <= {PARTNERS}"""

HOLIDAY_UPLIFT_SQL = "WITH " + CLEAN_CTES + "," + _LABEL_CTES + f""",
s AS (SELECT sale_date AS d, coalesce(l.category, 'unknown') AS category, item_cnt_day AS n
      FROM clean_rows c LEFT JOIN labels l ON c.item_id = l.item_id WHERE item_cnt_day > 0),
h AS (SELECT DISTINCT h_name, CAST(date AS DATE) AS d FROM holidays WHERE date IS NOT NULL
      AND CAST(date AS DATE) BETWEEN (SELECT min(d) FROM s) AND (SELECT max(d) FROM s)),
u AS (SELECT h.d, CAST(h.d + 7 * w AS DATE) AS other
      FROM (SELECT DISTINCT d FROM h) h, (SELECT unnest({list(WEEKS_AROUND)}) AS w)
      WHERE h.d + 7 * w BETWEEN (SELECT min(d) FROM s) AND (SELECT max(d) FROM s)
        AND h.d + 7 * w NOT IN (SELECT CAST(date AS DATE) FROM holidays WHERE date IS NOT NULL)),
t AS (SELECT category, d, sum(n) AS n FROM s GROUP BY ALL),
g AS (SELECT h_name, d, category FROM h, (SELECT DISTINCT category FROM s) WHERE d IN (SELECT d FROM u)),
e AS (SELECT g.*, coalesce((SELECT n FROM t WHERE t.category = g.category AND t.d = g.d), 0) AS units,
        coalesce((SELECT sum(n) FROM t JOIN u ON t.d = u.other WHERE t.category = g.category AND u.d = g.d), 0)
        / (SELECT count(*) FROM u WHERE u.d = g.d) AS usual FROM g)
SELECT h_name, category, count(*) AS days, sum(units) AS units, sum(usual) AS expected_units,
       CASE WHEN sum(usual) > 0 THEN sum(units) / sum(usual) END AS uplift
FROM e GROUP BY h_name, category"""

PRICE_ELASTICITY_SQL = "WITH " + CLEAN_CTES + "," + _LABEL_CTES + """,
n AS (SELECT item_id, date_block_num AS m, item_price, count(*) AS n FROM clean_rows
      WHERE item_price IS NOT NULL GROUP BY ALL),
p AS (SELECT item_id, m, item_price AS price FROM n
      QUALIFY row_number() OVER (PARTITION BY item_id, m ORDER BY n DESC, item_price) = 1),
q AS (SELECT item_id, date_block_num AS m, sum(item_cnt_day) AS units FROM clean_rows
      GROUP BY ALL HAVING max(item_cnt_day) > 0),
e AS (SELECT coalesce(l.category, 'unknown') AS category, a.m, b.price <> d.price AS changed,
             b.price / d.price AS ratio, ln(b.price / d.price) AS lx, ln(a.units / c.units) AS ly
      FROM q a JOIN q c ON a.item_id = c.item_id AND a.m = c.m + 1
      JOIN p b ON a.item_id = b.item_id AND a.m = b.m JOIN p d ON c.item_id = d.item_id AND c.m = d.m
      LEFT JOIN labels l ON a.item_id = l.item_id
      WHERE a.units > 0 AND c.units > 0 AND b.price > 0 AND d.price > 0),
r AS (SELECT *, lx - avg(lx) OVER w AS x, ly - avg(ly) OVER w AS y, min(ratio) OVER w < max(ratio) OVER w AS varied
      FROM e WINDOW w AS (PARTITION BY category, m)),
b AS (SELECT category, CASE WHEN bool_or(varied) THEN sum(x * y) / sum(x * x) END AS slope FROM r GROUP BY category)
SELECT category, count(*) AS events, CAST(count_if(changed) AS BIGINT) AS price_changes, any_value(slope) AS elasticity,
       CASE WHEN any_value(slope) IS NOT NULL AND count(*) - count(DISTINCT m) - 1 >= 1
            THEN sqrt(sum((y - slope * x) ** 2) / (count(*) - count(DISTINCT m) - 1) / sum(x * x)) END AS standard_error
FROM r JOIN b USING (category) GROUP BY category"""

STOCKOUT_GAPS_SQL = "WITH " + CLEAN_CTES + f""",
s AS (SELECT shop_id, item_id, sale_date AS d, item_cnt_day AS n FROM clean_remapped WHERE item_cnt_day > 0),
o AS (SELECT DISTINCT shop_id, d FROM s),
g AS (SELECT shop_id, item_id, d, lead(d) OVER (PARTITION BY shop_id, item_id ORDER BY d) AS nxt
      FROM (SELECT DISTINCT shop_id, item_id, d FROM s)),
l AS (SELECT g.shop_id, item_id, g.d, nxt, count(o.d) AS days, max(o.d) AS last_open
      FROM g LEFT JOIN o ON o.shop_id = g.shop_id AND o.d > g.d AND (nxt IS NULL OR o.d <= nxt) GROUP BY ALL),
m AS (SELECT *, CAST(CASE WHEN nxt IS NULL THEN last_open ELSE nxt - 1 END AS DATE) AS until,
             median(CASE WHEN nxt IS NOT NULL THEN days END) OVER w AS usual, count(nxt) OVER w AS closed
      FROM l WINDOW w AS (PARTITION BY shop_id, item_id)),
k AS (SELECT m.shop_id, m.item_id, m.d, nxt, days, usual,
             coalesce(sum(n) FILTER (s.d > m.d), 0) AS later, coalesce(sum(n) FILTER (s.d <= m.d), 0) AS earlier
      FROM m LEFT JOIN s ON s.item_id = m.item_id AND s.shop_id <> m.shop_id AND s.d <= until
                        AND s.d > m.d - CAST(until - m.d AS INTEGER)
      WHERE closed >= {MIN_GAPS} AND days > {LONG_GAP} * usual GROUP BY ALL)
SELECT shop_id, item_id, d AS last_sale, nxt AS next_sale, CAST(days AS INTEGER) AS gap_days, usual AS usual_gap,
       later AS other_units, earlier AS earlier_units, later > 0 AND 2 * later >= earlier AS missing_stock
FROM k"""

NEW_ITEM_FORECAST_SQL = "WITH " + PANEL_CTES + """,
first_months AS (SELECT item_id, min(date_block_num) AS m FROM panel GROUP BY item_id),
launches AS (SELECT p.* FROM panel p JOIN first_months f ON p.item_id = f.item_id AND p.date_block_num = f.m
             WHERE f.m > 0),
wanted AS (
  SELECT ID, CASE shop_id WHEN 57 THEN 0 WHEN 58 THEN 1 WHEN 11 THEN 10 WHEN 40 THEN 39 ELSE shop_id END AS shop_id,
         item_id, coalesce((SELECT min(category) FROM item_labels l WHERE l.item_id = f.item_id), 'unknown') AS category
  FROM forecast_pairs f WHERE item_id NOT IN (SELECT item_id FROM first_months)),
counted AS (
  SELECT w.*, (SELECT count(*) FROM launches l WHERE l.shop_id = w.shop_id AND l.category = w.category) AS here,
         (SELECT count(*) FROM launches l WHERE l.category = w.category) AS alike FROM wanted w)
SELECT ID, c.shop_id, c.item_id, c.category,
       CASE WHEN here > 0 THEN 'shop' WHEN alike > 0 THEN 'category' ELSE 'all' END AS basis,
       count(l.item_id) AS launch_rows, avg(l.item_cnt_M_sum) AS item_cnt_month
FROM counted c LEFT JOIN launches l ON (here = 0 OR l.shop_id = c.shop_id) AND (alike = 0 OR l.category = c.category)
GROUP BY ALL"""
