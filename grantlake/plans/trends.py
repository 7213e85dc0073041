"""What changes over time and between partners: funding, project versions, collaboration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.dates import LOAD_FORMATS, lenient_date
from grantlake.functions.numbers import to_number
from grantlake.functions.text import clean_text
from grantlake.operators.conform import current_projects
from grantlake.operators.dedupe import last_per_key
from grantlake.plans import duck
from grantlake.plans.search import ENRICHED_CTE
from grantlake.sources.tables import PROJECT_EXPORT, read_table


def funding_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects started and contribution per programme label and year, without gaps.

    Years without projects count zero.  ``growth`` is NULL in a label's first
    year and after a year without contribution.
    """
    projects = current_projects(read_table(spark, base_dir, PROJECT_EXPORT)).where(F.col("start_year").isNotNull())
    found = projects.groupBy("programme_label", F.col("start_year").alias("year")).agg(
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(F.sum("ec_max_contribution"), F.lit(0.0)).alias("eu_contribution"),
    )
    by_year = Window.partitionBy("programme_label").orderBy("year")
    # Each year with projects also stands for the empty years up to the next one.
    last = F.coalesce(F.lead("year").over(by_year) - 1, F.col("year"))
    every = found.withColumn("last", last).select(
        "programme_label", F.posexplode(F.sequence("year", "last")).alias("gap", "year"), "projects", "eu_contribution"
    )
    filled = every.select(
        "programme_label",
        "year",
        F.when(F.col("gap") == 0, F.col("projects")).otherwise(0).cast("bigint").alias("projects"),
        F.when(F.col("gap") == 0, F.col("eu_contribution")).otherwise(0.0).alias("eu_contribution"),
    )
    before = F.lag("eu_contribution").over(by_year)
    return filled.select(
        "*",
        F.sum("eu_contribution").over(by_year).alias("running_total"),
        F.when(before != 0, F.try_divide("eu_contribution", before)).alias("growth"),
    )


FUNDING_TIMELINE_SQL = (
    ENRICHED_CTE
    + """
, found AS (
  SELECT programme_label, start_year AS year, count(*) AS projects, coalesce(sum(ec_max_contribution), 0) AS amount
  FROM enriched WHERE start_year IS NOT NULL GROUP BY ALL
), years AS (
  SELECT programme_label, unnest(range(min(year), max(year) + 1)) AS year FROM found GROUP BY programme_label
), filled AS (
  SELECT y.programme_label, y.year, coalesce(f.projects, 0)::BIGINT AS projects,
         coalesce(f.amount, 0)::DOUBLE AS eu_contribution
  FROM years y LEFT JOIN found f ON y.year = f.year AND y.programme_label IS NOT DISTINCT FROM f.programme_label
)
SELECT *, sum(eu_contribution) OVER w AS running_total,
  CASE WHEN lag(eu_contribution) OVER w <> 0 THEN eu_contribution / lag(eu_contribution) OVER w END AS growth
FROM filled WINDOW w AS (PARTITION BY programme_label ORDER BY year)
"""
)

TRACKED = ["status", "end_date", "total_cost", "ec_max_contribution"]


def project_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of a project's status, end date and budget, with the time it held.

    Versions follow the export time, so a file that arrives late does not hide
    newer values.  The current version has no ``valid_to``.
    """
    export = read_table(spark, base_dir, PROJECT_EXPORT)
    states = last_per_key(export, ["id", "exported_at"], ["batch_no", "row_no"]).select(
        "id",
        "exported_at",
        F.upper(clean_text("status")).alias("status"),
        lenient_date("endDate", LOAD_FORMATS).alias("end_date"),
        to_number("totalCost").alias("total_cost"),
        to_number("ecMaxContribution").alias("ec_max_contribution"),
    )
    in_time = Window.partitionBy("id").orderBy("exported_at")
    values = F.struct(*TRACKED)
    same = values.eqNullSafe(F.lag(values).over(in_time))
    versions = states.withColumn("same", same).where(~F.col("same"))
    until = F.lead("exported_at").over(in_time)
    return versions.select("id", F.col("exported_at").alias("valid_from"), until.alias("valid_to"), *TRACKED)


PROJECT_HISTORY_SQL = f"""
WITH states AS (
  SELECT id, exported_at, upper({duck.clean('status')}) AS status, {duck.date('endDate')} AS end_date,
    {duck.number('totalCost')} AS total_cost, {duck.number('ecMaxContribution')} AS ec_max_contribution
  FROM (SELECT * FROM project_export WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, exported_at ORDER BY batch_no DESC, row_no DESC) = 1)
), versions AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY id ORDER BY exported_at)
  QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
    OR end_date IS DISTINCT FROM lag(end_date) OVER w OR total_cost IS DISTINCT FROM lag(total_cost) OVER w
    OR ec_max_contribution IS DISTINCT FROM lag(ec_max_contribution) OVER w
)
SELECT id, exported_at AS valid_from, lead(exported_at) OVER (PARTITION BY id ORDER BY exported_at) AS valid_to,
  status, end_date, total_cost, ec_max_contribution
FROM versions
"""


def collaboration_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of institutions that share projects: how many, when and for how much.

    A project's pairs are generated one by one from its sorted names and
    summed in the same task, so only distinct pairs are shuffled.
    """
    projects = last_per_key(read_table(spark, base_dir, PROJECT_EXPORT), "id", ["batch_no", "row_no"])
    names = F.filter(F.transform(F.split("org_names", r" \| "), clean_text), lambda x: x.isNotNull())
    partners = projects.select(
        F.sort_array(F.array_distinct(names)).alias("orgs"),
        F.year(lenient_date("startDate", LOAD_FORMATS)).cast("bigint").alias("year"),
        F.coalesce(to_number("ecMaxContribution"), F.lit(0.0)).alias("amount"),
    )
    firsts = partners.select("*", F.posexplode("orgs").alias("at", "org_a"))
    rest = F.slice("orgs", F.col("at") + 2, F.size("orgs"))
    pairs = firsts.select("org_a", F.explode(rest).alias("org_b"), "year", "amount")
    return pairs.groupBy("org_a", "org_b").agg(
        F.count(F.lit(1)).alias("projects"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("amount").alias("eu_contribution"),
    )


COLLABORATION_NETWORK_SQL = f"""
WITH members AS (
  SELECT DISTINCT id, {duck.clean('name')} AS org, year({duck.date('startDate')})::BIGINT AS year,
    coalesce({duck.number('ecMaxContribution')}, 0) AS amount
  FROM (SELECT *, unnest(string_split(org_names, ' | ')) AS name FROM {duck.CURRENT_PROJECTS})
)
SELECT a.org AS org_a, b.org AS org_b, count(*)::BIGINT AS projects, min(a.year) AS first_year,
  max(a.year) AS last_year, sum(a.amount)::DOUBLE AS eu_contribution
FROM members a JOIN members b ON a.id = b.id AND a.org < b.org GROUP BY ALL
"""
