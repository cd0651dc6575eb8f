"""Structured Streaming jobs over game-log files as they land."""

from hoopspark.streaming.game_logs import run_game_log_stream

__all__ = ["run_game_log_stream"]
