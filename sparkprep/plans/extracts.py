"""Jobs over raw CSV extracts of population lines (``population_csv_files``).

Each extract is a file of its own with its own header. Extracts overlap in
country and year; a newer file's figures replace those of an older one, and
files modified at the same time are ordered by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.functions import to_number
from sparkprep.operators import stats
from sparkprep.operators.profile import ENTITY_CANDIDATES
from sparkprep.session import run_folder, stored
from sparkprep.sources.csv_files import read_csv_files
from sparkprep.sources.tables import read_table

AGE_GROUPS = ["pop_0_14", "pop_15_64", "pop_65_plus"]
MEASURES = [*AGE_GROUPS, "urban_pct"]
TEXTS = ["country", "continent", "income_group", "notes"]
LINE = ["path", "record_no", "country", "continent", "income_group", "year", *MEASURES, "notes"]
# Years between two known lines of a country that are filled in at most this far apart.
MOST_YEARS_APART = 10


def population_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The records of all extracts as one typed table, written to a run folder.

    The rejected files go beside it, with the reason. Numbers that do not parse
    are NULL, and so are years that aren't whole.
    """
    out = run_folder(spark, "population-extracts")
    names = {c: [c] for c in [*TEXTS, "year", *MEASURES]} | {"country": ENTITY_CANDIDATES}
    lines, rejected = read_csv_files(read_table(spark, tables, "population_csv_files"), names)
    rejected.coalesce(1).write.parquet(f"{out}/rejected_files")
    year = to_number(F.col("year"))
    typed = {c: to_number(F.col(c)) for c in MEASURES} | {"year": F.when(year == F.floor(year), year.try_cast("long"))}
    lines.withColumns(typed).select(*LINE).write.parquet(f"{out}/lines")
    return spark.read.parquet(f"{out}/lines")


def dated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines with a country, and when their file was modified."""
    # without the contents this is a small table, and stored it is known to be
    files = stored(read_table(spark, tables, "population_csv_files").select("path", "modified_at"), "extract-dates")
    return population_csv_ingest(spark, tables).where("country is not null").join(files, "path")


def newest(column: str) -> Column:
    """The last non-null value in the order of files and records; partial results merge in any order."""
    value = F.col(column)
    return F.max(F.when(value.isNotNull(), F.struct("modified_at", "path", "record_no", value.alias("value"))))["value"].alias(column)


def current_lines(lines: DataFrame) -> DataFrame:
    """One line per country and year with each age group's newest value, the total and the number of lines merged."""
    merged = lines.where("year is not null").groupBy("country", "year").agg(*map(newest, AGE_GROUPS), F.count("*").alias("n_rows"))
    return merged.withColumn("total", F.col("pop_0_14") + F.col("pop_15_64") + F.col("pop_65_plus"))


def population_current_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Current figures of each country and year, with age shares and growth over the calendar year before."""
    by_year = Window.partitionBy("country").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("total").over(by_year))
    lines = current_lines(dated_lines(spark, tables)).withColumn("before", before)
    shares = [F.when(F.col("total") != 0, 100 * F.col(c) / F.col("total")).alias(c.replace("pop", "share")) for c in AGE_GROUPS]
    growth = F.when(F.col("before") != 0, 100 * (F.col("total") / F.col("before") - 1)).alias("growth_pct")
    return lines.select("country", "year", *AGE_GROUPS, "total", *shares, growth, "n_rows")


def population_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Every published figure that differs from the one before it, with the time for which it held."""
    lines = dated_lines(spark, tables).where("year is not null")
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct("record_no", c)))[c].alias(c) for c in AGE_GROUPS]
    by_file = lines.groupBy("country", "year", "modified_at", "path").agg(*last)
    figures = stats.unpivot_values(by_file, AGE_GROUPS, ["country", "year", "modified_at", "path"], "measure").where("value is not null")
    order = Window.partitionBy("country", "year", "measure").orderBy("modified_at", "path")
    changed = (figures.withColumn("previous", F.lag("value").over(order))
               .where(F.col("previous").isNull() | (F.col("previous") != F.col("value"))))
    change = F.when(F.col("previous") != 0, 100 * (F.col("value") / F.col("previous") - 1)).alias("change_pct")
    return changed.select("country", "year", "measure", F.row_number().over(order).alias("revision"), "path", "value", "previous", change,
                          F.col("modified_at").alias("valid_from"), F.lead("modified_at").over(order).alias("valid_to"))


def with_filled_years(known: DataFrame) -> DataFrame:
    """Adds a line for each year between two known ones of a country, every age group on a straight line between them."""
    by_year = Window.partitionBy("country").orderBy("year")
    following = known.withColumn("next", F.lead(F.struct("year", *AGE_GROUPS)).over(by_year))
    apart = F.col("next.year") - F.col("year")
    steps = F.when(apart.between(2, MOST_YEARS_APART), F.sequence(F.lit(0), apart.cast("int") - 1)).otherwise(F.array(F.lit(0)))
    lines = following.withColumn("apart", apart).withColumn("step", F.explode(steps))
    values = {c: F.when(F.col("step") == 0, F.col(c)).otherwise(F.col(c) + (F.col(f"next.{c}") - F.col(c)) * F.col("step") / F.col("apart"))
              for c in AGE_GROUPS}
    return lines.withColumns(values | {"year": F.col("year") + F.col("step"), "estimated": F.col("step") > 0}).select(
        "country", "year", *AGE_GROUPS, "estimated")


def population_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Yearly sums of the world, each continent, each income group and both together."""
    lines = stored(dated_lines(spark, tables), "dated-lines")
    groups = ["continent", "income_group"]
    belongs = lines.groupBy("country").agg(*map(newest, groups))
    known = current_lines(lines).where("total is not null")
    filled = with_filled_years(known).join(belongs, "country").withColumn("total", sum(map(F.col, AGE_GROUPS)))
    sums = [F.sum(c).alias(c) for c in [*AGE_GROUPS, "total"]]
    found = filled.groupingSets([["year"], ["year", "continent"], ["year", "income_group"], ["year", *groups]], "year", *groups).agg(
        F.grouping_id().alias("left_out"), F.count("*").alias("n_countries"), F.count_if("estimated").alias("n_estimated"), *sums)
    level = F.element_at(F.array(*map(F.lit, ["both", "continent", "income_group", "world"])), F.col("left_out").cast("int") + 1)
    dependency = F.when(F.col("pop_15_64") != 0, 100 * F.col("pop_65_plus") / F.col("pop_15_64")).alias("old_age_dependency")
    return found.select(level.alias("level"), "year", *groups, "n_countries", "n_estimated", *AGE_GROUPS, "total", dependency)


def extract_pair_density(spark: SparkSession, tables: str) -> DataFrame:
    """Joint bin counts of neighbouring measures in each extract, by country where it has at most twelve."""
    lines = population_csv_ingest(spark, tables)
    return stats.pair_density(lines, list(zip(MEASURES, MEASURES[1:])), 30, by=["path"], entity="country").select(
        "path", "x_col", "y_col", "country", "x_bin", "y_bin", "count")
