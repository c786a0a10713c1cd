-- `text` for the `markup` of each row of `elements`. Of the named entities, only those that Spanish
-- pages use are known here.
WITH stripped AS (
    SELECT *, regexp_extract_all(regexp_replace(markup, '<[^>]*>', '', 'g'), '&#?\w+;|&|[^&]+') AS pieces
    FROM elements
)
SELECT * EXCLUDE (pieces), regexp_replace(coalesce(array_to_string([
           CASE WHEN piece LIKE '&#%;' THEN chr(('0' || piece[3:-2])::INT)
                ELSE coalesce(MAP {'&amp;': '&', '&nbsp;': chr(160), '&Ntilde;': 'Ñ', '&ntilde;': 'ñ',
                                   '&quot;': '"', '&lt;': '<', '&gt;': '>'}[piece], piece) END
           FOR piece IN pieces], ''), ''), '^[[:space:]]+|[[:space:]]+\z', '', 'g') AS text
FROM stripped
