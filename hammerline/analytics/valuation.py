"""What unsold listings could have fetched, by earlier sales of comparable cars."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.functions.models import MODEL_RULES, model_family
from hammerline.functions.text import fold
from hammerline.lineage import materialize
from hammerline.schemas import KEY


class PriceCounts:
    """Counts of sales by price that give the n-th lowest price, all in logarithmic time."""

    def __init__(self, prices: np.ndarray):
        self._prices = prices.tolist()
        self._size = 1 << max(0, len(prices) - 1).bit_length()
        self._tree = [0] * (2 * self._size)

    def add(self, place: int, count: int) -> None:
        place += self._size
        while place:
            self._tree[place] += count
            place //= 2

    @property
    def total(self) -> int:
        return self._tree[1]

    def nth(self, n: int) -> int:
        """The price with ``n`` lower ones before it."""
        at = 1
        while at < self._size:
            at *= 2
            if n >= self._tree[at]:
                n -= self._tree[at]
                at += 1
        return self._prices[at - self._size]

    def median(self) -> float | None:
        return (self.nth((self.total - 1) // 2) + self.nth(self.total // 2)) / 2 if self.total else None


def medians(asked: list[int], days: np.ndarray, prices: np.ndarray, counts: np.ndarray, span: int) -> list[tuple[int, float | None]]:
    """Number and median of the sales in the ``span`` days up to each asked one, in its order.
    Both lists of days rise."""
    distinct, places = np.unique(prices, return_inverse=True)
    held, days, places, counts = PriceCounts(distinct), days.tolist(), places.tolist(), counts.tolist()
    out, first, end = [], 0, 0
    for day in asked:
        while end < len(days) and days[end] <= day:
            held.add(places[end], counts[end])
            end += 1
        while first < end and days[first] < day - span:
            held.add(places[first], -counts[first])
            first += 1
        out.append((held.total, held.median()))
    return out


def unsold_listing_values(listings: DataFrame, years: int = 3, days: int = 365, rules=MODEL_RULES) -> DataFrame:
    """Median price of comparable sales for each unsold listing.

    Comparable are sold listings of the same model, at most ``years`` older or newer, that
    ended within ``days`` before it or on the same day. The model is the model family, else make
    and model as text without case and extra blanks; without a model nothing is comparable.

    No pairs of listings are made. Unsold listings that ask for the same model, year and day
    are answered once, and sales of one day and price count as one row. Each sale goes to the
    years and the two spans of days that may ask for it, where a window slides over the days.
    """
    family = model_family(F.col("make"), F.col("model_raw"), rules)
    model = fold(F.col("model_raw"))
    named = F.when(F.col("model_family").isNotNull(), F.struct(F.lit("").alias("make"), F.col("model_family").alias("model"))).when(
        model != "", F.struct(fold(F.col("make")).alias("make"), model.alias("model"))
    )
    cars = listings.select(*KEY, family.alias("model_family"), "make", "model_raw", "year", F.unix_date("auction_end_date").alias("day"), "sale_price", "sold")
    cars = materialize(cars)  # the family's rules run once, not wherever the model is used
    cars = cars.withColumn("car", F.to_json(F.struct(F.col("model_family").isNotNull(), named)))
    cars = cars.withColumn("car", F.when(named.isNotNull(), F.col("car"))).drop("make", "model_raw")

    unsold = cars.where("NOT sold")
    span = F.floor(F.col("day") / days)
    asked = unsold.where("car IS NOT NULL AND year IS NOT NULL AND day IS NOT NULL").select("car", "year", "day", span.alias("span")).distinct()
    sales = cars.where("sold AND car IS NOT NULL AND sale_price IS NOT NULL").groupBy("car", "year", "day", "sale_price").count()
    sales = sales.select("car", F.explode(F.sequence(F.col("year") - years, F.col("year") + years)).alias("year"), "day", "sale_price", "count")
    sales = sales.select("*", F.explode(F.array(span, span + 1)).alias("span")).join(asked, ["car", "year", "span"], "left_semi")

    def answer(asked: pa.Table, sales: pa.Table) -> pa.Table:
        asked, sales = asked.sort_by("day"), sales.sort_by("day")
        found = medians(asked["day"].to_pylist(), *(np.asarray(sales[name]) for name in ("day", "sale_price", "count")), days)
        columns = {name: asked[name] for name in ("car", "year", "day")}
        counts, prices = zip(*found) if found else ((), ())
        return pa.table({**columns, "comparables": pa.array(counts, pa.int64()), "median_price": pa.array(prices, pa.float64())})

    # toDF gives the columns of each side an identity of their own.
    groups = [df.toDF(*df.columns).groupBy("car", "year", "span") for df in (asked, sales)]
    found = groups[0].cogroup(groups[1]).applyInArrow(answer, "car string, year int, day int, comparables long, median_price double")
    share = F.when(F.col("median_price") != 0, F.col("sale_price") / F.col("median_price"))
    return unsold.join(found, ["car", "year", "day"], "left").select(
        *KEY, "model_family", F.coalesce("comparables", F.lit(0).cast("long")).alias("comparables"), "median_price",
        F.col("sale_price").alias("high_bid"), share.alias("bid_share"),
    )
