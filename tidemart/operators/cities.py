"""One spelling per city, despite accents and typing errors.

Spellings are compared within their state. Those that differ only in accents are the same name. A rare
name is a typing error when a much more frequent one is a single slip away: a letter missing, added,
changed or moved. Two such names always have a common form once each loses at most one letter, so names
meet by these short forms and are never compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.text import without_accents

# A name with more rows than this, and more than this share of the rows of its neighbour, is a city of its own.
FEW_ROWS, FEW_SHARE = 5, 0.05
# Letters of names in which a slip can be told from another city; longer texts are not names.
SHORTEST, LONGEST = 4, 100


def _shortened(name: Column) -> Column:
    """``name`` and what remains of it without any one letter."""
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    fits = F.length(name).between(SHORTEST, LONGEST)
    return F.when(fits, F.array_distinct(F.concat(F.array(name), without))).otherwise(F.array(name))


def _largest_neighbour(forms: DataFrame, among: DataFrame) -> DataFrame:
    """``state``, ``name`` and the most frequent name of ``among`` that shares a form with it, if that
    one is frequent enough to make ``name`` an error."""
    best = among.groupBy("state", "form").agg(F.max(F.struct("n", "name")).alias("best"))
    rare = (F.col("n") <= FEW_ROWS) | (F.col("n") <= FEW_SHARE * F.col("best.n"))
    return (forms.join(best, ["state", "form"]).where((F.col("best.n") > F.col("n")) & rare)
            .groupBy("state", "name").agg(F.max("best").alias("best"))
            .select("state", "name", F.col("best.name").alias("right_name")))


def build_city_names(places: DataFrame, location: str) -> DataFrame:
    """``state``, ``spelling``, ``rows`` and ``city_name`` of each spelling in ``places`` (``state``, ``city``).

    ``city_name`` is the most frequent spelling of the city. An error takes the name of its most frequent
    neighbour that is no error itself; if all are, it keeps its own. Rows without a city or state are left
    out. Everything after the first count works on one row per spelling; ``location`` keeps them.
    """
    spark = places.sparkSession
    counted = (places.where("state is not null and city is not null")
               .groupBy("state", F.col("city").alias("spelling")).agg(F.count("*").alias("rows"))
               .withColumn("name", without_accents(F.col("spelling"))))
    counted.write.parquet(f"{location}/spellings")
    spellings = spark.read.schema(counted.schema).parquet(f"{location}/spellings")

    names = spellings.groupBy("state", "name").agg(
        F.sum("rows").alias("n"), F.max_by("spelling", F.struct("rows", "spelling")).alias("usual"))
    forms = names.select("state", "name", "n", F.explode(_shortened(F.col("name"))).alias("form"))
    errors = _largest_neighbour(forms, forms).select("state", "name")
    sound = forms.join(errors, ["state", "name"], "left_anti")
    mended = _largest_neighbour(forms.join(errors, ["state", "name"], "left_semi"), sound)
    usual = names.select("state", F.col("name").alias("right_name"), F.col("usual").alias("city_name"))
    return (spellings.join(mended, ["state", "name"], "left")
            .withColumn("right_name", F.coalesce("right_name", "name"))
            .join(usual, ["state", "right_name"])
            .select("state", "spelling", "rows", "city_name"))


def unify_city_names(customers: DataFrame, sellers: DataFrame, location: str) -> DataFrame:
    """Write staged customers and sellers with their ``city_name``; return the names of all spellings.

    ``location`` receives ``customers``, ``sellers`` and ``city_names``. The name is NULL for rows without
    a city or state.
    """
    tables = {"customers": (customers, "customer"), "sellers": (sellers, "seller")}
    customer, seller = (df.select(F.col(f"{of}_state").alias("state"), F.col(f"{of}_city").alias("city"))
                        for df, of in tables.values())
    found = build_city_names(customer.unionByName(seller), location)
    found.write.parquet(f"{location}/city_names")
    names = found.sparkSession.read.schema(found.schema).parquet(f"{location}/city_names")
    for table, (df, of) in tables.items():
        known = names.select(F.col("state").alias(f"{of}_state"), F.col("spelling").alias(f"{of}_city"), "city_name")
        df.join(known, [f"{of}_state", f"{of}_city"], "left").select(*df.columns, "city_name").write.parquet(
            f"{location}/{table}")
    return names
