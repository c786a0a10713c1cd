-- The score of each centre or class `c` for the (`id`, `model_key`, `metric`, `value`) of `inputs`.
WITH terms AS (
    SELECT model_key, kind, intercepts, classes, f.name AS metric, f.mean, f.scale,
           generate_subscripts(f.weights, 1)::INT AS c, unnest(f.weights) AS weight
    FROM (SELECT *, unnest(features) AS f FROM model_store)
), scaled AS (
    SELECT *, coalesce((value - mean) / nullif(scale, 0), 0) AS z
    FROM inputs JOIN terms USING (model_key, metric)
), scores AS (
    SELECT id, model_key, kind, c, if(kind = 'clustering', c - 1, any_value(classes[c])) AS code,
           if(kind = 'clustering', -sqrt(sum(pow(z - weight, 2))),
              any_value(intercepts[c]) + sum(z * weight)) AS score
    FROM scaled GROUP BY id, model_key, kind, c
), shifted AS (
    SELECT *, exp(score - max(score) OVER (PARTITION BY id, model_key)) AS odds FROM scores
)
SELECT *, odds / sum(odds) OVER (PARTITION BY id, model_key) AS probability,
       row_number() OVER (PARTITION BY id, model_key ORDER BY score DESC, c) = 1 AS best,
       if(kind = 'clustering',
          coalesce(['INTERIORES DEFENSIVAS', 'ANOTADORAS BASE', 'EXTERIORES DE ROTACION',
                    'INTERIORES DOMINANTES'][c], 'Perfil desconocido'),
          coalesce(MAP {0: 'alto', 1: 'bajo', 2: 'medio'}[code], code::VARCHAR)) AS label
FROM shifted
