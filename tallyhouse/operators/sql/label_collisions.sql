WITH labelled AS (
    SELECT 'segment' AS kind, id, organization_id, label FROM segments
    UNION ALL
    SELECT 'filter', id, organization_id, label FROM filters
),
-- lower() maps letter by letter, so the dotted capital I and the final sigma are handled first.
normalized AS (
    SELECT *, lower(regexp_replace(
        replace(trim(regexp_replace(label, '[ \t\r\n]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775)),
        '([\p{Lu}\p{Ll}]\p{Mn}*)Σ($|[^\p{Lu}\p{Ll}\p{Mn}])', '\1ς\2', 'g'
    )) AS alike
    FROM labelled WHERE organization_id IS NOT NULL AND label IS NOT NULL
)
SELECT kind, id, organization_id, label,
       min(id) OVER same AS group_id, count(*) OVER same AS n_alike,
       count(*) OVER (PARTITION BY kind, organization_id, label) AS n_identical
FROM normalized
WINDOW same AS (PARTITION BY kind, organization_id, alike)
QUALIFY n_alike > 1
