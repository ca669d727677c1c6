-- Per language and source: its distance to every other source, and the 50 terms that it overuses most.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), vocabulary AS (
    SELECT lang, term,
        1 + 1000000000 * (count(*)::HUGEINT + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS lang_share
    FROM occurrences GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), counts AS (
    SELECT lang, source, term, lang_share, count(doc)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN vocabulary USING (lang)
    LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS share FROM counts
    UNION ALL BY NAME
    SELECT DISTINCT lang, source, '' AS term, 0 AS share FROM docs
), items AS (
    SELECT lang, own.source, 'pair' AS part, other.source AS item, sum(abs(own.share - other.share))::BIGINT AS value
    FROM shares own JOIN shares other USING (lang, term) WHERE own.source <> other.source GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (share - lang_share)::BIGINT FROM shares WHERE n > 0 AND share > lang_share
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
