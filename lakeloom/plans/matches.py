"""Season match files: loaded through a manifest, combined although their headers
drift between seasons, converted to JSON Lines, dated from two text formats,
tagged with their source file and fully refreshed into one table.

Team records are asked directly of the same CSV files, before any load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import parse_date
from lakeloom.operators.columns import conform
from lakeloom.schemas import schema
from lakeloom.sources.files import listed_files, query_file, read_drifting_csv, read_json, read_manifest, string_schema

MATCH_SCHEMA = schema(
    "match_id int, match_date date, venue string, team1 string, team2 string, toss_winner string, toss_decision string, "
    "stage string, first_innings_score int, first_innings_wicket int, second_innings_score int, "
    "second_innings_wicket int, match_winner string, won_by string, margin int, player_of_match string, source_file string"
)
# Header spellings seen across seasons, by normalised name.
HEADER_ALIASES = {
    "id": "match_id",
    "date": "match_date",
    "veneu": "venue",
    "team_1": "team1",
    "team_2": "team2",
    "first_innings": "first_innings_score",
    "seconds_innings_wicket": "second_innings_wicket",
    "winner": "match_winner",
    "player_of_the_match": "player_of_match",
}
# Date formats of the season files, tried in order.
DATE_FORMATS = ["dd-MM-yyyy", "d-MMM-yy"]


def load_matches(spark: SparkSession, manifest: DataFrame, base: str, root: str) -> DataFrame:
    """Load every listed season file into the matches table, replacing its rows; returns the table.

    Listed files that ``base`` lacks are named in the table ``missing_files`` beside it.
    """
    combined, missing = read_manifest(spark, manifest, "file_name", base, lambda paths: read_drifting_csv(spark, paths, HEADER_ALIASES))
    spark.createDataFrame([(n,) for n in missing], "file_name string").write.mode("overwrite").parquet(f"{root}/missing_files")
    combined.write.mode("overwrite").json(f"{root}/json")
    text = read_json(spark, f"{root}/json", string_schema(combined.columns))
    dated = text.withColumn("match_date", parse_date(F.trim(F.col("match_date")), DATE_FORMATS))
    conform(dated, MATCH_SCHEMA).write.mode("overwrite").parquet(f"{root}/matches")
    return spark.read.schema(MATCH_SCHEMA).parquet(f"{root}/matches")


def team_season_records(spark: SparkSession, manifest: DataFrame, base: str) -> DataFrame:
    """Played, won and lost matches of each team per season file, by SQL on the listed CSV files where they lie.

    Teams are told apart by their names exactly as written. A match without a winner has no result.
    """
    found, _ = listed_files(spark, manifest, "file_name", base)
    return query_file(
        spark,
        [f"{base.rstrip('/')}/{n}" for n in found],
        """
        SELECT source_file AS season_file, team, count(*) AS played, count_if(match_winner = team) AS won,
               count_if(match_winner <> team) AS lost, count_if(match_winner IS NULL) AS no_result
        FROM (SELECT source_file, nullif(match_winner, '') AS match_winner, explode(array_distinct(array(team1, team2))) AS team
              FROM season_files)
        WHERE team <> ''
        GROUP BY source_file, team
        """,
        view="season_files",
        aliases=HEADER_ALIASES,
    )
