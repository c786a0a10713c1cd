WITH listed AS (
    SELECT model_key, unnest(features) AS f, generate_subscripts(features, 1)::INT AS position
    FROM model_store WHERE kind = 'clustering'
), coordinates AS (
    SELECT *, unnest(f.weights) AS z, generate_subscripts(f.weights, 1)::INT AS c FROM listed
)
SELECT model_key, c - 1 AS cluster, position, f.name AS metric, z, f.mean + f.scale * z AS centre_value,
       coalesce(['INTERIORES DEFENSIVAS', 'ANOTADORAS BASE', 'EXTERIORES DE ROTACION',
                 'INTERIORES DOMINANTES'][c], 'Perfil desconocido') AS profile,
       coalesce(['blue', 'red', 'green', 'purple'][c], 'gray') AS colour
FROM coordinates
