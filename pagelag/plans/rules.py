"""Configuration that defines how the most outdated page is determined."""

from dataclasses import dataclass

from pyspark.sql import Column

from pagelag.functions.dates import calendar_gap, numeric_gap


@dataclass(frozen=True)
class ReportRules:
    """Rules for matching links, measuring date gaps and handling ties.

    Attributes:
        top_n: Number of largest categories in scope; ``None`` means all categories.
        match_namespace: Join links to target pages on namespace and title. If false, a link matches
            every page with its title.
        calendar_days: Measure gaps in calendar days. If false, subtract dates as ``yyyyMMdd`` integers.
        repeat_ties: Emit one staleness row per target tied for a page's maximum gap, instead of one per page.
    """

    top_n: int | None = 10
    match_namespace: bool = True
    calendar_days: bool = True
    repeat_ties: bool = False

    @property
    def target_key(self) -> list[str]:
        """The join key columns that identify a link's target."""
        return (
            ["target_page_title", "target_namespace"]
            if self.match_namespace
            else ["target_page_title"]
        )

    def gap(self, later: Column, earlier: Column) -> Column:
        """Return the date difference ``later - earlier``, measured according to ``calendar_days``."""
        return (
            calendar_gap(later, earlier)
            if self.calendar_days
            else numeric_gap(later, earlier)
        )


STANDARD_RULES = ReportRules()

# Reproduces figures that were computed with plain MySQL joins and date subtraction.
AS_WRITTEN_RULES = ReportRules(
    match_namespace=False, calendar_days=False, repeat_ties=True
)

ALL_CATEGORIES_RULES = ReportRules(top_n=None)
