-- Counts the phrases of each length separately, and tries both cuts of every candidate.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')),
               '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, n_words,
           unnest([array_to_string(words[i:i + n_words - 1], ' ')
                   FOR i IN range(1, len(words) - n_words + 2)]) AS phrase
    FROM pieces, range(1, 4) AS lengths(n_words)
), counts AS (
    SELECT lang, phrase, n_words, count(*) AS f FROM occurrences GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, n_words, f AS a, string_split(phrase, ' ') AS words
    FROM counts WHERE n_words > 1 AND f >= 10
), inner_phrases AS (
    SELECT lang, a AS longer,
           unnest([array_to_string(words[1:2], ' '), array_to_string(words[2:3], ' ')]) AS phrase
    FROM candidates WHERE n_words = 3
), cuts AS (
    SELECT *, unnest(range(1, n_words)) AS cut
    FROM candidates c
    WHERE NOT EXISTS (
        SELECT 1 FROM inner_phrases i
        WHERE i.lang = c.lang AND i.phrase = c.phrase AND 100 * i.longer >= 50 * c.a)
), scored AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:cut], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE n_words = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
