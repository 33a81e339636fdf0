-- levenshtein counts bytes, so each pair's letters are first replaced by one-byte stand-ins.
WITH cards AS (
    SELECT DISTINCT client_id, replace(lower(trim(surname, ' ')), 'ё', 'е') AS family,
           replace(lower(trim(name, ' ')), 'ё', 'е') AS given, dt_birth[:10] AS born
    FROM total_clients
    WHERE family <> '' AND given <> '' AND born <> ''
), pairs AS (
    SELECT a.client_id AS client_a, b.client_id AS client_b,
           regexp_extract_all(a.family, '(?s).') AS letters_a,
           regexp_extract_all(b.family, '(?s).') AS letters_b,
           list_distinct(letters_a || letters_b) AS alphabet
    FROM cards a JOIN cards b ON a.given = b.given AND a.born = b.born AND a.client_id < b.client_id
)
SELECT client_a, client_b,
       min(levenshtein(
           array_to_string([chr(list_position(alphabet, x)) FOR x IN letters_a], ''),
           array_to_string([chr(list_position(alphabet, x)) FOR x IN letters_b], '')
       ))::INTEGER AS edits
FROM pairs
GROUP BY client_a, client_b
HAVING edits <= 2
