"""Who the customers are: one trusted record each, and people registered under more than one number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.sources.storage import gathered, materialize

SAME = ["age", "gender_id", "geography_id", "bank_doj"]
#: With more records than this, comparing all with each other costs more than spelling out their surnames.
BUSY = 500


def _near_spellings(name):
    """The name itself and the name without each one of its characters.

    Two names that are one edit apart always have one of these in common.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), shorter))


def possible_duplicate_customers(customerinfo: DataFrame, busy: int = BUSY) -> DataFrame:
    """Pairs of customers with equal age, gender, region and joining date, and surnames at most one edit apart.

    Where at most `busy` records share these four values, each is compared with the others. In larger
    groups, records only meet if they also share a spelling of the surname, so that a busy joining
    day doesn't bring all its customers together.
    """
    surname = F.regexp_replace(F.lower("surname"), r"^\s+|\s+$", "")
    people = customerinfo.select("customer_id", *SAME, surname.alias("name")).dropna().where("name != ''").distinct()
    sizes = people.groupBy(*SAME).agg(F.count("*").alias("sharing")).where("sharing > 1")
    # Read several times below; reading the dates and surnames again would take far longer than the search.
    people = materialize(people.join(sizes, SAME))

    def matches(records: DataFrame, keys: list[str]) -> DataFrame:
        others = records.select(*keys, F.col("customer_id").alias("other_customer_id"), F.col("name").alias("other_name"))
        return (
            records.join(others, keys)
            .where("customer_id < other_customer_id")
            .select("customer_id", "other_customer_id", F.levenshtein("name", "other_name", 1).alias("edits"))
            .where("edits >= 0")
        )

    few, many = people.where(F.col("sharing") <= busy), people.where(F.col("sharing") > busy)
    spelled = many.withColumn("spelling", F.explode(_near_spellings(F.col("name"))))
    found = matches(few, SAME).unionByName(matches(spelled, [*SAME, "spelling"]))
    return found.groupBy("customer_id", "other_customer_id").agg(F.min("edits").alias("surname_edits"))


def customer_master(customerinfo: DataFrame, accounts: DataFrame, exits: DataFrame) -> DataFrame:
    """One record per customer from all rows delivered for them, each column settled on its own.

    Missing values never win. The earliest joining date counts, otherwise the highest value; of
    account columns, the value with the longest tenure. One row that shows an exit is enough.
    `conflicts` names the columns whose rows disagreed.
    """
    surname = F.when(F.col("surname").rlike(r"\S"), F.col("surname"))
    people = customerinfo.withColumn("surname", surname)
    personal = [c for c in people.columns if c != "customer_id"]
    banking = [c for c in accounts.columns if c != "customer_id"]
    differs = lambda c: (F.min(c) != F.max(c)).alias(f"_{c}")
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("tenure", F.col(c).alias("value"))))["value"].alias(c)
    people = gathered(people).groupBy("customer_id").agg(
        *((F.min if c == "bank_doj" else F.max)(c).alias(c) for c in personal), *map(differs, personal)
    )
    held = gathered(accounts).groupBy("customer_id").agg(*map(latest, banking), *map(differs, banking), F.max("exited").alias("_left"))
    held = held.withColumns(
        {
            "exited": F.when(F.col("_left") == 1, 1).otherwise(F.col("exited")),
            "is_active_member": F.when(F.col("_left") == 1, 0).otherwise(F.col("is_active_member")),
        }
    )
    left = exits.groupBy("customer_id").agg(F.min("exit_date").alias("exit_date"))
    conflicts = F.array_compact(F.array(*(F.when(F.col(f"_{c}"), F.lit(c)) for c in sorted(personal + banking))))
    # Joined to both sides, since Spark would shuffle the wide rows of the full join again.
    people = people.join(left, "customer_id", "left")
    held = held.join(left.withColumnRenamed("exit_date", "_exit_date"), "customer_id", "left")
    exit_date = F.coalesce("exit_date", "_exit_date").alias("exit_date")
    return people.join(held, "customer_id", "full").select("customer_id", *personal, *banking, exit_date, conflicts.alias("conflicts"))
