"""Analysis parameters. The defaults describe the shop's 2026 summer season."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

SHOP_UTC_OFFSET = -7

# Start date of the order history and the as-of timestamp used by the named queries.
HISTORY_START = date(2025, 5, 1)
AS_OF = datetime(2026, 9, 1, 7, tzinfo=UTC)


def add_months(day: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def start_of_day(day: date, utc_offset: int = 0) -> datetime:
    """Return the UTC timestamp of local midnight on `day`, given a `utc_offset` in hours."""
    return datetime.combine(day, time(), UTC) - timedelta(hours=utc_offset)


@dataclass(frozen=True)
class Period:
    """A half-open time interval `[start, end)`. A bound of None leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        for name in ("start", "end"):
            if bound := getattr(self, name):
                if bound.tzinfo is None:
                    raise ValueError(
                        f"the {name} of a period needs a time zone, got {bound}"
                    )
                object.__setattr__(self, name, bound.astimezone(UTC))
        if self.start and self.end and self.start >= self.end:
            raise ValueError(f"a period must end after it starts, got {self}")

    def __str__(self) -> str:
        return "/".join(
            bound.isoformat() if bound else ".." for bound in (self.start, self.end)
        )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period from its string representation."""
        return cls(
            *(
                None if bound == ".." else datetime.fromisoformat(bound)
                for bound in text.split("/")
            )
        )

    @classmethod
    def of_days(cls, start: date, end: date, utc_offset: int = 0) -> Period:
        """Create a period between local midnight on `start` and on `end`, given a `utc_offset` in hours."""
        return cls(start_of_day(start, utc_offset), start_of_day(end, utc_offset))

    def month_slices(self) -> list[Period]:
        """Split this period at UTC month boundaries. The first and last slices may be partial months."""
        if not (self.start and self.end):
            raise ValueError(f"an open period has no month slices, got {self}")
        bounds = [self.start]
        while bounds[-1] < self.end:
            bounds.append(
                min(
                    start_of_day(add_months(bounds[-1].date().replace(day=1), 1)),
                    self.end,
                )
            )
        return [Period(start, end) for start, end in zip(bounds, bounds[1:])]


@dataclass(frozen=True)
class Rules:
    """Business rules for classifying wine, cases, shipping charges and summer months."""

    # Products whose title contains any of these (case-insensitive substring match) are not wine.
    non_wine_words: tuple[str, ...] = (
        "TASTING",
        "TASTE",
        "GIFT CARD",
        "MEMBERSHIP",
        "SHIPPING",
        "EVENT",
        "TICKET",
        "MERCH",
    )
    # Minimum number of bottles in a case.
    case_bottles: int = 12
    # Shipping charges from one cent up to this amount are promotional.
    promo_max_cents: int = 150
    # Shipping charges at or above this amount are treated as samples of the standard rate.
    full_freight_cents: int = 200
    # UTC months in which wine ships by air instead of ground to avoid heat damage.
    summer_months: tuple[int, ...] = (6, 7, 8, 9)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "non_wine_words", tuple(word.upper() for word in self.non_wine_words)
        )
        object.__setattr__(self, "summer_months", tuple(self.summer_months))
        if not (self.non_wine_words and all(self.non_wine_words)):
            raise ValueError(
                "there must be at least one non-wine word, and none may be blank"
            )
        if not 0 < self.promo_max_cents < self.full_freight_cents:
            raise ValueError(
                "a promotional charge must be above 0 and below full freight"
            )


@dataclass(frozen=True)
class Promotion:
    """A shipping promotion's UTC date range, comparison periods and gross margin."""

    start: date = date(2026, 6, 1)
    end: date = date(2026, 8, 16)
    margin: float = 0.70

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a promotion must end after it starts, got {self.start} to {self.end}"
            )
        if not 0 < self.margin <= 1:
            raise ValueError(
                f"the margin must be above 0 and at most 1, got {self.margin}"
            )

    @property
    def current(self) -> Period:
        """The promotion period."""
        return Period.of_days(self.start, self.end)

    @property
    def prior(self) -> Period:
        """The same period in the prior year."""
        return Period.of_days(add_months(self.start, -12), add_months(self.end, -12))

    @property
    def pre(self) -> Period:
        """The twelve-month baseline before the promotion, when cases shipped at standard rates."""
        return Period.of_days(add_months(self.start, -12), self.start)

    @property
    def span(self) -> Period:
        """The union of `pre` and `current`, which also covers `prior`."""
        return Period(self.pre.start, self.current.end)

    @property
    def trend(self) -> Period:
        """The open-ended period starting fourteen months before the promotion."""
        return Period(start_of_day(add_months(self.start, -14)))

    @property
    def days(self) -> int:
        """The duration of the promotion in days."""
        return (self.end - self.start).days

    @property
    def months(self) -> list[int]:
        """The calendar months (1 to 12) from the start date through the end date."""
        month_diff = (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )
        return sorted(
            {add_months(self.start, offset).month for offset in range(month_diff + 1)}
        )


@dataclass(frozen=True)
class Feature:
    """A campaign featuring the magnums of one vintage. An empty `vintage` matches all vintages."""

    start: date = date(2026, 8, 14)
    end: date = date(2026, 9, 1)
    vintage: str = "2014"
    utc_offset: int = SHOP_UTC_OFFSET

    @property
    def window(self) -> Period:
        """The campaign period, with both bounds at local midnight."""
        return Period.of_days(self.start, self.end, self.utc_offset)


@dataclass(frozen=True)
class SendPlan:
    """Send-time parameters: the sender's UTC offset, the weekday (Monday is 0) and the lookback window."""

    utc_offset: int = SHOP_UTC_OFFSET
    weekday: int = 2
    recent_days: int = 90
    as_of: datetime = AS_OF

    def __post_init__(self) -> None:
        if self.weekday not in range(7):
            raise ValueError(
                f"the weekday must be 0 (Monday) to 6 (Sunday), got {self.weekday}"
            )

    @property
    def recent(self) -> Period:
        """The open-ended period starting `recent_days` before `as_of`."""
        return Period(self.as_of - timedelta(days=self.recent_days))
