SELECT row_id, p.season, player, team, metric, value, if(value < whisker_low, 'low', 'high') AS side
FROM $dataset_values JOIN $dataset_box_stats USING (metric) JOIN player_seasons p USING (row_id)
WHERE value NOT BETWEEN whisker_low AND whisker_high
