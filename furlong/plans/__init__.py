"""Jobs over a folder of source tables.

Each job takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet`` (race_results, horse_history, card_entries, runner_scores,
race_pages, horse_pages, card_pages, model_candidates), and returns a DataFrame.
"""
