"""Numeric page features derived from the page and link tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.graph.edges import compute_degrees
from pagelag.plans.pages import page_day

# Non-article namespaces: talk, user, user talk, project, file, template and category.
_NAMESPACES = (1, 2, 3, 4, 6, 10, 14)

# Ages are measured from this quantile of all page dates, so that future-dated outliers do not shift them.
_REFERENCE_DATE_QUANTILE = 0.999

PAGE_FEATURES = {
    "log_age": "log1p(greatest(age, 0))",
    "is_undated": "age IS NULL",
    "log_length": "log1p(greatest(page_len, 0))",
    "is_redirect": "page_is_redirect <=> 1",
    "log_links_out": "log1p(coalesce(n_out, 0))",
    "log_links_in": "log1p(coalesce(n_in, 0))",
    "is_dead_end": "coalesce(n_out, 0) = 0",
    **{
        f"in_namespace_{namespace}": f"page_namespace <=> {namespace}"
        for namespace in _NAMESPACES
    },
}


def build_page_features(page: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``page_id``, ``page_day`` and one non-null column per entry of ``PAGE_FEATURES``."""
    dated_pages = page.withColumn("page_day", page_day())
    reference_day = dated_pages.agg(
        F.percentile(F.unix_date("page_day"), _REFERENCE_DATE_QUANTILE)
    ).scalar()
    enriched_pages = dated_pages.withColumn(
        "age", reference_day - F.unix_date("page_day")
    ).join(
        compute_degrees(edges).withColumnRenamed("node", "page_id"), "page_id", "left"
    )
    feature_exprs = (
        f"double({expr}) AS {name}" for name, expr in PAGE_FEATURES.items()
    )
    return enriched_pages.selectExpr("page_id", "page_day", *feature_exprs)
