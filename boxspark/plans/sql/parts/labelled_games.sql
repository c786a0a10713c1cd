-- The scouted games with their labels.
SELECT g.*, min_games, coalesce(lang = 'Castellano', false) AS spanish,
       printf('%s %02d', if(spanish, 'Jornada', 'Round'), game_no) AS round_label,
       printf('%s %02d', if(phase_games = 1, if(spanish, 'Jornada', 'Round'),
                            if(spanish, 'Fase', 'Phase')), phase) AS phase_label
FROM $scout_games g JOIN report_requests USING (request_id)
