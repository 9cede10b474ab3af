"""Platform, browser and tool usage per site, parsed from user agent strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.operators.skew import join_lookup
from hitmill.storage.scratch import materialize


def software_shares(hits: DataFrame) -> DataFrame:
    """Compute `hits`, `visitors` and `share` of site hits per site, `platform`, `product` and `major` version.

    A hit counts once per product and version in its user agent, or once with a null product if there are none.
    Each visitor has one user agent, so visitor counts are additive and each agent is parsed only once per site.
    """
    user_agent = F.col("ua")
    product_parts = F.split("declared", "/")
    visitors = hits.groupBy("idsite", user_agent, "cip").count()
    agents = visitors.groupBy("idsite", user_agent).agg(
        F.sum("count").alias("hits"), F.count("*").alias("visitors")
    )
    agents = agents.withColumns(
        {
            "platform": extract_platform(user_agent),
            "products": extract_products(user_agent),
        }
    )
    agents = materialize(agents.drop("ua"), "site-agents")
    software = agents.withColumn("declared", F.explode_outer("products")).groupBy(
        "idsite", "platform", "declared"
    )
    software = software.agg(*(F.sum(name).alias(name) for name in ("hits", "visitors")))
    site_totals = materialize(
        agents.groupBy("idsite").agg(F.sum("hits").alias("site_hits")), "site-hits"
    )
    return join_lookup(software, site_totals, ["idsite"]).select(
        "idsite",
        "platform",
        product_parts[0].alias("product"),
        product_parts[1].alias("major"),
        "hits",
        "visitors",
        (F.col("hits") / F.col("site_hits")).alias("share"),
    )


def extract_platform(user_agent: Column) -> Column:
    """Extract the first field of the first comment, e.g. `Windows NT 10.0` from `(Windows NT 10.0; Win64)`, or null."""
    return F.nullif(F.trim(F.regexp_extract(user_agent, r"\(([^;()]*+)", 1)), F.lit(""))


def extract_products(user_agent: Column) -> Column:
    """Extract the distinct product tokens outside comments, each with its major version, e.g. `Firefox/124`."""
    return F.array_distinct(
        F.regexp_extract_all(
            _strip_comments(user_agent), F.lit("(?<![^ ])[^ /]++/[0-9]++"), 0
        )
    )


def _strip_comments(user_agent: Column) -> Column:
    """Replace each comment with a space. Comments may be nested, and an unclosed one runs to the end of the string."""

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        is_open_paren = token == "("
        text = F.when(depth > 0, state["text"]).otherwise(
            F.concat(state["text"], F.when(is_open_paren, " ").otherwise(token))
        )
        depth_delta = (
            F.when(is_open_paren, 1).when((token == ")") & (depth > 0), -1).otherwise(0)
        )
        return F.struct(text.alias("text"), (depth + depth_delta).alias("depth"))

    initial_state = F.struct(F.lit("").alias("text"), F.lit(0).alias("depth"))
    return F.aggregate(
        F.regexp_extract_all(user_agent, F.lit("[()]|[^()]++"), 0),
        initial_state,
        consume_token,
    )["text"]
