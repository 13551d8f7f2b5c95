"""Category rules: keyword flags, group roll-up, single label and multi-label.

Category names are English ``Group - Subgroup`` text.  A flag is a plain
substring test on the lower-cased name, with no word boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords searched in the lower-cased category name, in this order.
KEYWORDS = ("music", "game", "book", "gifts", "movie", "payment cards", "programs",
            "ps", "xbox", "accessories", "consoles", "software", "office", "tickets",
            "delivery")

# Labels in weight order: the label at position n (from 1) is chosen when the
# weighted flag sum is n.
LABELS = ("music", "book", "gifts", "movie", "payment cards", "programs", "tickets",
          "delivery", "games", "game accessories", "electronic accessories")

# Category ids whose movie, music and games flags are cleared (payment cards only).
PAYMENT_CARD_ONLY_IDS = (32,)
# Category ids whose games flag is cleared.
NOT_GAMES_IDS = (35,)
# Category ids labelled electronic accessories.
ELECTRONIC_ACCESSORY_IDS = (0, 81, 82, 83)
# Category ids grouped as "others" in the multi-label variant.
OTHER_IDS = (0, 8, 81, 82, 83)


def flag_name(text: str) -> str:
    """Column name of a keyword or label: spaces become underscores."""
    return text.replace(" ", "_")


def keyword_flags(lowered: Column, keywords=KEYWORDS) -> dict[str, Column]:
    """0/1 flag per keyword; a NULL name gives 0."""
    return {flag_name(k): F.coalesce(lowered.contains(k).cast("int"), F.lit(0))
            for k in keywords}


def _clamp(expr: Column, lo: int | None, hi: int | None) -> Column:
    if lo is not None:
        expr = F.when(expr < lo, F.lit(lo)).otherwise(expr)
    if hi is not None:
        expr = F.when(expr > hi, F.lit(hi)).otherwise(expr)
    return expr.cast("int")


def rollup_flags(f: dict[str, Column], category_id: Column) -> dict[str, Column]:
    """The eleven group flags from the fifteen keyword flags, with id overrides."""
    games = _clamp(f["game"] + f["ps"] + f["xbox"] - 2 * f["accessories"]
                   - 2 * f["consoles"], 0, 1)
    game_accessories = _clamp(f["accessories"] + f["consoles"], None, 1)
    programs = _clamp(f["programs"] + f["software"] + f["office"], None, 1)
    card_only = category_id.isin(*PAYMENT_CARD_ONLY_IDS)
    not_games = card_only | category_id.isin(*NOT_GAMES_IDS)
    zero = F.lit(0)
    return {
        "music": F.when(card_only, zero).otherwise(f["music"]),
        "book": f["book"],
        "gifts": f["gifts"],
        "movie": F.when(card_only, zero).otherwise(f["movie"]),
        "payment_cards": f["payment_cards"],
        "programs": programs,
        "tickets": f["tickets"],
        "delivery": f["delivery"],
        "games": F.when(not_games, zero).otherwise(games),
        "game_accessories": game_accessories,
        "electronic_accessories":
            category_id.isin(*ELECTRONIC_ACCESSORY_IDS).cast("int"),
    }


def label_code(groups: dict[str, Column]) -> Column:
    """Weighted flag sum: weight n for the n-th label."""
    expr = F.lit(0)
    for weight, label in enumerate(LABELS, start=1):
        expr = expr + groups[flag_name(label)] * weight
    return expr.cast("int")


def label_of_code(code: Column) -> Column:
    """The label at position ``code`` (from 1), NULL when out of range."""
    names = F.array(*[F.lit(x) for x in LABELS])
    return F.when((code >= 1) & (code <= len(LABELS)), F.element_at(names, code))


def flag_count(groups: dict[str, Column]) -> Column:
    expr = F.lit(0)
    for label in LABELS:
        expr = expr + groups[flag_name(label)]
    return expr.cast("int")


def multilabel_flags(f: dict[str, Column], category_id: Column) -> dict[str, Column]:
    """Exploration variant: ten flags, any number set, without a decoded label."""
    card_only = category_id.isin(*PAYMENT_CARD_ONLY_IDS)
    not_games = card_only | category_id.isin(*NOT_GAMES_IDS)
    zero = F.lit(0)
    games = _clamp(f["game"] + f["ps"] + f["xbox"], None, 1)
    return {
        "music": F.when(card_only, zero).otherwise(f["music"]),
        "book": f["book"],
        "gifts": f["gifts"],
        "movie": F.when(card_only, zero).otherwise(f["movie"]),
        "payment_cards": f["payment_cards"],
        "programs": _clamp(f["programs"] + f["software"] + f["office"], None, 1),
        "accessories": _clamp(f["accessories"] + f["consoles"], None, 1),
        "tickets": f["tickets"],
        "games": F.when(not_games, zero).otherwise(games),
        "others": category_id.isin(*OTHER_IDS).cast("int"),
    }
