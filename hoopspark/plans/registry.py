"""Name-to-job table used by the command line and the tests."""

from __future__ import annotations

from hoopspark.plans import core, models, reports, warehouse

QUERIES = {
    "game_log_latest": core.game_log_latest,
    "team_game": core.team_game,
    "player_season": core.player_season,
    "team_season": core.team_season,
    "team_form": core.team_form,
    "current_form": core.current_form,
    "roster_carryover": core.roster_carryover,
    "game_features": core.game_features,
    "game_features_imputed": core.game_features_imputed,
    "game_results": core.game_results,
    "carryover_histogram": core.carryover_histogram,
    "carryover_extremes": core.carryover_extremes,
    "seasons": reports.seasons,
    "standings": reports.standings,
    "best_team_per_season": reports.best_team_per_season,
    "team_history": reports.team_history,
    "player_history": reports.player_history,
    "player_index": reports.player_index,
    "home_away_splits": reports.home_away_splits,
    "leaderboard": reports.leaderboard,
    "leaderboards_all": reports.leaderboards_all,
    "player_search": reports.player_search,
    "player_directory": reports.player_directory,
    "player_latest": reports.player_latest,
    "player_career_arcs": reports.player_career_arcs,
    "team_efficiency": reports.team_efficiency,
    "team_improvement": reports.team_improvement,
    "team_power_ratings": reports.team_power_ratings,
    "player_comparison": reports.player_comparison,
    "efficient_scorers": reports.efficient_scorers,
    "road_records": reports.road_records,
    "league_averages": reports.league_averages,
    "player_stat_percentiles": reports.player_stat_percentiles,
    "record_reconciliation": reports.record_reconciliation,
    "head_to_head": reports.head_to_head,
    "rest_impact": reports.rest_impact,
    "holdout_split": models.holdout_split,
    "split_summary": models.split_summary,
    "cv_folds": models.cv_folds,
    "baseline_scores": models.baseline_scores,
    "model_metrics": models.model_metrics,
    "roc_auc": models.roc_auc,
    "roc_curve": models.roc_curve,
    "calibration": models.calibration,
    "calibration_approx": models.calibration_approx,
    "win_model_training": models.win_model_training,
    "model_coefficients": models.model_coefficients,
    "win_model_forest": models.win_model_forest,
    "win_model_knn": models.win_model_knn,
    "feature_ablation": models.feature_ablation,
    "model_comparison": models.model_comparison,
    "model_roundtrip": models.model_roundtrip,
    "matchup_features": models.matchup_features,
    "predict_matchups": models.predict_matchups,
    "grid_search": models.grid_search,
    "win_model_backtest": models.win_model_backtest,
    "opening_weeks_forecast": models.opening_weeks_forecast,
    "game_day_forecast": models.game_day_forecast,
    "warehouse_load": warehouse.warehouse_load,
    "season_publish": warehouse.season_publish,
    "metrics_build": warehouse.metrics_build,
    "sql_preview": warehouse.sql_preview,
    "json_records": warehouse.json_records,
    "game_log_quarantine": warehouse.game_log_quarantine,
    "warehouse_audit": warehouse.warehouse_audit,
    "table_counts": warehouse.table_counts,
    "feature_audit": warehouse.feature_audit,
}
