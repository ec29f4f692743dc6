"""Conversions from betting lines to win probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.functions.numeric import as_column

# Spread points per unit of log-odds.
POINTS_PER_LOGIT = 6.0


def implied_probability(moneyline: Column | str) -> Column:
    """Return the break-even probability implied by American odds, including the bookmaker's margin."""
    abs_odds = F.abs(moneyline)
    return F.when(as_column(moneyline) < 0, abs_odds).otherwise(100.0) / (
        abs_odds + 100.0
    )


def fair_probability(
    home: Column | str = "home_moneyline", away: Column | str = "away_moneyline"
) -> Column:
    """Return the home win probability with the margin removed, or null if either moneyline is null."""
    p_home = implied_probability(home)
    return p_home / (p_home + implied_probability(away))


def overround(
    home: Column | str = "home_moneyline", away: Column | str = "away_moneyline"
) -> Column:
    """Return the bookmaker's margin: the sum of the two implied probabilities minus 1."""
    return implied_probability(home) + implied_probability(away) - 1


def spread_probability(spread: Column | str = "spread_line") -> Column:
    """Return the home win probability from the home team's point spread, which is negative for a favourite.

    ``market.lines.SpreadSignConventions`` converts sources that quote favourites as positive.
    """
    return 1 / (1 + F.exp(as_column(spread) / POINTS_PER_LOGIT))


def market_probability() -> Column:
    """Return a game's home win probability from its moneylines, falling back to the spread and then to null."""
    return F.coalesce(fair_probability(), spread_probability())
