"""Bradley-Terry weights for teams, quarterbacks, coaches and home advantage, fitted on game outcomes."""

from pyspark.sql import DataFrame

from matchcast.features.vocabulary import TOKEN_COLUMNS
from matchcast.models.paired import Design, PairedModels, Problem, join_slot_weights
from matchcast.models.roster import Roster
from matchcast.models.scaling import Scaler
from matchcast.models.sharded import solved
from matchcast.runtime import checkpoint_to_shared_dir, create_small_df

STRENGTH_SCHEMA = "domain string, token string, n_games bigint, weight double"
HOME = "home"


def fit_strengths(
    games: DataFrame, penalty: float = 1.0, tolerance: float = 1e-9
) -> DataFrame:
    """Fit strengths on decided games with canonical teams and return them as ``STRENGTH_SCHEMA`` rows.

    The result is empty unless both labels occur. The weights minimise total log-loss plus an L2 term: half the
    ``penalty`` times their sum of squares. Home advantage is not regularised.
    """
    n_games, n_home_wins = games.selectExpr("count(*)", "count_if(y_home = 1)").first()
    if not 0 < n_home_wins < n_games:
        return create_small_df(games.sparkSession, [], STRENGTH_SCHEMA)
    roster = Roster.of(games)
    train_df = roster.with_slots(games.select("y_home", *TOKEN_COLUMNS)).selectExpr(
        "CAST(array() AS array<double>) AS features",
        "slots",
        "y_home AS label",
        "array(0) AS subsets",
    )
    design = Design(0, roster.n_slots)
    untrained = PairedModels.untrained(
        design, [Scaler.neutral(0)], [Problem(0, penalty, penalty)]
    )
    with solved(untrained, checkpoint_to_shared_dir(train_df), tolerance) as fitted:
        (weights,) = fitted.take([0]).coefficients.T
    home_advantage_df = create_small_df(
        games.sparkSession,
        [(HOME, HOME, n_games, weights[design.intercept])],
        STRENGTH_SCHEMA,
    )
    return join_slot_weights(roster.table, weights[design.identities]).unionByName(
        home_advantage_df
    )
