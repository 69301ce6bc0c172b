"""Records and names that mean the same thing: double reports of one collision, misspelt streets."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import strip_white_space, valid_time_text
from crashwise.io import new_shared_dir, write_table

FACTORS = [f"factor_vehicle_{i}" for i in range(1, 6)]
VEHICLES = [f"vehicle_type_{i}" for i in range(1, 6)]
CASUALTIES = [c for c in S.TABLE_COLUMNS if c.endswith(("_injured", "_killed"))]
DETAILS = ["casualties", "factors", "vehicles"]
#: About 150 metres in degrees.
NEAR = 0.0015
#: Deletion variants are taken from a name's first characters.
VARIANT_CHARACTERS = 16


def _collision_facts(collisions: DataFrame) -> DataFrame:
    """One row per key: day, minute, place, casualties, and the factors and vehicles in any order."""
    whole = (collisions.where(F.col("crash_date").isNotNull() & F.col("unique_key").isNotNull())
             .groupBy("unique_key").agg(*(F.max(c).alias(c) for c in S.TABLE_COLUMNS if c != "unique_key")))
    clock = F.split("crash_time", ":")
    located = ~((F.col("latitude") == 0) & (F.col("longitude") == 0))

    def any_order(columns: list[str]) -> Column:
        text = F.concat_ws("\n", F.sort_array(F.array(*(F.upper(strip_white_space(c)) for c in columns))))
        return F.when(text != "", text)

    return whole.select(
        "unique_key", "crash_date",
        F.when(valid_time_text("crash_time"), clock[0].cast("int") * 60 + clock[1].cast("int")).alias("minute"),
        F.when(located, F.col("latitude")).cast("double").alias("lat"), F.when(located, F.col("longitude")).cast("double").alias("lon"),
        F.upper(strip_white_space(F.coalesce("on_street_name", "off_street_name"))).alias("street"), "borough",
        F.concat_ws(",", *(F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in CASUALTIES)).alias("casualties"),
        any_order(FACTORS).alias("factors"), any_order(VEHICLES).alias("vehicles"))


def _coded(facts: DataFrame) -> DataFrame:
    """The same facts with fingerprints for the texts that are only compared for equality."""
    texts = ["street", "borough", *DETAILS]
    return facts.select("unique_key", "crash_date", "minute", "lat", "lon",
                        *(F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in texts))


def _cell(side: str, half: float) -> list[Column]:
    return [F.floor(F.col(f"{side}{c}") * 100 + half) for c in ("lat", "lon")]


def _span(minute: Column, minutes: int) -> Column:
    return F.coalesce(F.floor(minute / (8 * minutes)).cast("int"), F.lit(-1))


def _meetings(records: DataFrame, minutes: int) -> DataFrame:
    """Each record, with all that is compared, in a block for every kind of place and span of time.

    Grid cells come in two grids, shifted by half, so that near values meet in
    one of them even when a border of the other parts them.  A record shortly
    before the end of a span also goes to the next one.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    blocks = F.array(*(F.when(located, F.xxhash64("crash_date", *_cell("", half))) for half in (0.0, 0.5)),
                     F.when(F.col("street").isNotNull(), F.xxhash64("crash_date", "street")),
                     F.when(F.col("factors").isNotNull() & F.col("vehicles").isNotNull(), F.xxhash64("crash_date", *DETAILS)))
    spans = F.array_distinct(F.array(_span(F.col("minute"), minutes), _span(F.col("minute") + minutes, minutes)))
    return (records.select("*", F.posexplode(blocks).alias("kind", "block")).where("block is not null").drop("crash_date")
            .withColumn("span", F.explode(spans)).repartition("block", "kind", "span"))


def _meeting_pairs(sent: DataFrame, minutes: int) -> DataFrame:
    """Pairs a and b of one block at most `minutes` apart, each in the later record's span and the first kind they share."""
    same_cell = [(x[0] == y[0]) & (x[1] == y[1]) for x, y in ((_cell("a.", half), _cell("b.", half)) for half in (0.0, 0.5))]
    first = F.when(same_cell[0], 0).when(same_cell[1], 1).when(F.col("a.street") == F.col("b.street"), 2).otherwise(3)
    apart = F.abs(F.col("a.minute") - F.col("b.minute"))
    meet = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("block", "kind", "span")]
    return (sent.alias("a").join(sent.alias("b"), meet)
            .where((F.col("a.unique_key") < F.col("b.unique_key")) & (apart.isNull() | (apart <= minutes)))
            .where((F.col("a.kind") == first) & (F.col("a.span") == _span(F.greatest("a.minute", "b.minute"), minutes))))


def _compared(pairs: DataFrame) -> DataFrame:
    """How the two sides a and b of each pair agree: `place`, and one of yes, no and open for each detail."""
    def agree(name: str) -> Column:
        same = F.col(f"a.{name}") == F.col(f"b.{name}")
        return F.when(same, "yes").when(~same, "no").otherwise("open")

    far = F.greatest(F.abs(F.col("a.lat") - F.col("b.lat")), F.abs(F.col("a.lon") - F.col("b.lon")))
    place = (F.when(F.greatest(F.col("a.lat"), F.col("a.lon")).isNotNull() & (far <= NEAR), "near").when(far > NEAR, "far")
             .when(F.col("a.street") == F.col("b.street"), "street").when(F.col("a.street") != F.col("b.street"), "other street")
             .when(F.col("a.borough") != F.col("b.borough"), "other borough").otherwise("open"))
    return pairs.select("a.unique_key", F.col("b.unique_key").alias("other_key"), place.alias("place"), *(agree(c).alias(c) for c in DETAILS))


def fit_match_weights(found: list[tuple], chance: list[tuple], all_pairs: float, rounds: int = 200) -> dict[tuple, float]:
    """The probability that a pair with a given agreement is one collision, by expectation maximisation.

    `found` holds (place, details..., number) of the candidate pairs, `chance`
    the same of pairs drawn at random, and `all_pairs` is the number of pairs
    at about the same time, nearly all of which are different collisions.
    Details depend on one another in random pairs, so these are counted
    together; among true pairs each is taken as independent.
    """
    patterns, counts = [tuple(r[:-1]) for r in found], np.array([r[-1] for r in found], dtype=float)
    total = sum(r[-1] for r in chance)

    def share(part: slice) -> np.ndarray:
        seen: dict[tuple, float] = {}
        for *pattern, n in chance:
            seen[tuple(pattern)[part]] = seen.get(tuple(pattern)[part], 0) + n
        return np.array([(seen.get(p[part], 0) + 0.5) / (total + 1) for p in patterns])

    by_chance = share(slice(0, 1)) * share(slice(1, None))
    levels = [np.array([p[i] for p in patterns]) for i in range(len(patterns[0]) if patterns else 0)]
    weight = np.ones(len(patterns))
    for column in levels:
        weight *= np.where(np.isin(column, ["yes", "near", "street"]), 0.9, 0.05)
    matches = max(1.0, float((counts * weight).sum()))
    posterior = np.zeros(len(patterns))
    for _ in range(rounds):
        odds = matches / all_pairs * weight / by_chance
        posterior = odds / (1 + odds)
        expected = counts * posterior
        matches = max(float(expected.sum()), 1e-6)
        weight = np.ones(len(patterns))
        for column in levels:
            for level in np.unique(column):
                weight[column == level] *= (expected[column == level].sum() + 0.01) / (matches + 0.05)
    return dict(zip(patterns, posterior.tolist(), strict=True))


def same_collision_candidates(collisions: DataFrame, minutes: int = 15) -> DataFrame:
    """Pairs of different keys whose records likelier than not describe one collision.

    Only records of one day and about one time that also share the place or
    all details are compared, so a street that holds much of the data fills no
    task.  How telling an agreement is comes from the data: by chance from as
    many random pairs as there are records, for true pairs by expectation
    maximisation over the few patterns of agreement.  Pairs are found twice,
    to count their patterns and to keep the likely ones, as their number may
    grow with the square of the records.
    """
    spark = collisions.sparkSession
    facts = write_table(_collision_facts(collisions), new_shared_dir(spark, "collision_facts"))
    records = _coded(facts)
    sent = _meetings(records, minutes).persist(StorageLevel.DISK_ONLY)
    sent.count()  # the stored partitions then serve both joins without another shuffle
    compared = _compared(_meeting_pairs(sent, minutes))

    size = max(facts.count(), 1)
    draw = [records.withColumn("ball", F.pmod(F.xxhash64(F.lit(side), "unique_key"), F.lit(size))).alias(side) for side in "ab"]
    random_pairs = _compared(draw[0].join(draw[1], F.col("a.ball") == F.col("b.ball")).where("a.unique_key != b.unique_key"))
    pattern = ["place", *DETAILS]
    found, chance = ([tuple(r) for r in frame.groupBy(*pattern).count().collect()] for frame in (compared, random_pairs))
    span = F.floor(F.col("minute") / (2 * minutes))
    together = facts.groupBy("crash_date", span.alias("span")).count().agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).first()[0]
    fitted = fit_match_weights(found, chance, max(together or 0.0, float(sum(r[-1] for r in found)), 1.0))
    likely = [(*p, probability) for p, probability in fitted.items() if probability >= 0.5]  # at most one for each pattern
    chosen = spark.createDataFrame(likely, ", ".join(f"{c} string" for c in pattern) + ", Probability double")
    same = compared.join(F.broadcast(chosen), pattern).select(F.col("unique_key").alias("KeyA"), F.col("other_key").alias("KeyB"), "Probability")
    stored = write_table(same, new_shared_dir(spark, "collision_pairs"))
    sent.unpersist()
    return stored


def _without_one(text: Column) -> Column:
    """All texts that a text gives with one character left out."""
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))).otherwise(F.array().cast("array<string>"))


def street_name_matches(collisions: DataFrame) -> DataFrame:
    """Pairs of street names one or two edits apart with the same digits, the commoner name as the likely one.

    Two such names share a text that each gives with at most two characters
    left out.  That also holds for their first characters alone, so a long
    name has no more variants than a short one.  Names meet over these variants
    and are then compared as a whole.
    """
    spellings = (collisions.select(F.explode(F.array("on_street_name", "cross_street_name")).alias("name"))
                 .where(F.col("name").isNotNull()).groupBy("name").count())
    names = (spellings.groupBy(F.upper(strip_white_space("name")).alias("name")).agg(F.sum("count").alias("mentions"))
             .where(F.col("name") != ""))
    start = F.substr(F.col("name"), F.lit(1), F.lit(VARIANT_CHARACTERS))
    one = _without_one(start)
    variants = F.array_distinct(F.concat(F.array(start), one, F.flatten(F.transform(one, _without_one))))
    keys = names.select("name", "mentions", F.explode(variants).alias("variant")).select(
        "name", "mentions", F.xxhash64("variant", F.regexp_replace("name", "[^0-9]", "")).alias("key"))
    a, b = keys.alias("a"), keys.alias("b")
    distance = F.levenshtein("a.name", "b.name", 2)
    digits = [F.regexp_replace(f"{side}.name", "[^0-9]", "") for side in "ab"]
    pairs = (a.join(b, F.col("a.key") == F.col("b.key"))
             .where((F.col("a.mentions") < F.col("b.mentions"))
                    | ((F.col("a.mentions") == F.col("b.mentions")) & (F.col("a.name") > F.col("b.name"))))
             .where((F.abs(F.length("a.name") - F.length("b.name")) <= 2) & (digits[0] == digits[1]) & (distance > 0)))
    return pairs.select(F.col("a.name").alias("Street"), F.col("b.name").alias("LikelyStreet"), distance.alias("Distance"),
                        F.col("a.mentions").alias("StreetMentions"), F.col("b.mentions").alias("LikelyStreetMentions")).distinct()


STREET_NAME_MATCHES_SQL = r"""
WITH n AS (SELECT upper(regexp_replace(name, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS name, count(*) AS mentions
           FROM (SELECT on_street_name AS name FROM collisions UNION ALL SELECT cross_street_name FROM collisions)
           WHERE name IS NOT NULL GROUP BY 1)
SELECT a.name, b.name, CAST(levenshtein(a.name, b.name) AS INT), a.mentions, b.mentions
FROM n a JOIN n b ON a.name <> '' AND b.name <> '' AND abs(length(a.name) - length(b.name)) <= 2
  AND regexp_replace(a.name, '[^0-9]', '', 'g') = regexp_replace(b.name, '[^0-9]', '', 'g')
  AND (a.mentions < b.mentions OR (a.mentions = b.mentions AND a.name > b.name))
WHERE levenshtein(a.name, b.name) <= 2
"""
