WITH labelled AS (
    SELECT *, unnest(if(spanish,
        ['1 Media', if(win, '2 Victoria', '2 Derrota'), if(home, '3 Local', '3 Visitante'),
         if(easy, '4 Facil', '4 Dificil'), if(vs_top, '5 Equipos Top', NULL),
         if(vs_bottom, '5 Equipos Cola', NULL), if(last3, '6 Ultimos 3', NULL)],
        ['1 Average', if(win, '2 Win', '2 Lost'), if(home, '3 Local', '3 Away'),
         if(easy, '4 Easy', '4 Tough'), if(vs_top, '5 Top Teams', NULL),
         if(vs_bottom, '5 Bot. Teams', NULL), if(last3, '6 Last 3', NULL)])) AS segment
    FROM $scouted_sides
), grouped AS (
    SELECT struct_pack(request_id, team, segment, spanish) AS key, * FROM labelled
    WHERE segment IS NOT NULL
)
SELECT * EXCLUDE (spanish)
         REPLACE (segment || if(side = 'own', '', if(spanish, ' Rival', ' Against')) AS segment)
FROM $side_figures
