"""DuckDB SQL reference implementations of the quality queries, used as an independent check."""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM repeated, range(3) steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) AS copies, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split)
    GROUP BY doc_id, line
), line_counts AS (
    SELECT doc_id, sum(copies) AS total, sum(copies - 1) AS extra, sum((copies - 1) * size) AS lost
    FROM lines WHERE size > 0 GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(extra, 0)::BIGINT AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) AS n_letterless_words,
           len([w FOR w IN words IF regexp_matches(w, '\p{Lu}\p{Lu}')
                AND NOT regexp_matches(w, '\p{Ll}')]) AS n_shouted_words,
           coalesce(total, 0)::BIGINT AS n_lines,
           coalesce(lost, 0)::BIGINT AS dup_line_words
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
), judged AS (
    SELECT *, [n_words < 50, 2 * n_repeat_words > n_words, 10 * n_symbols > n_words,
               2 * n_shouted_words > n_words, 10 * n_letterless_words > 3 * n_words,
               word_chars < 2 * n_words OR word_chars > 15 * n_words,
               10 * dup_line_words > 3 * n_words, 10 * n_dup_lines > 3 * n_lines,
               n_words < 5 * n_lines] AS failed,
           ['too_short', 'repeated_phrases', 'symbols', 'shouting', 'few_letters',
            'odd_word_length', 'words_in_repeated_lines'] AS enforced
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed[1] OR failed[2] AS base_failed, NOT list_bool_or(failed[:7]) AS kept,
       n_letterless_words, n_shouted_words, n_lines, dup_line_words,
       list_sum([failed[bit + 1]::INT << bit FOR bit IN range(9)])::BIGINT AS failures,
       2 AS policy_version,
       coalesce(array_to_string([enforced[n] FOR n IN range(1, 8) IF failed[n]], ','), '')
           AS rejected_by
FROM judged
"""

RULE_ABLATIONS = f"""
WITH ledger AS (SELECT failures, n_words FROM ({QUALITY_VERDICTS})),
policies(policy_version, bits) AS (VALUES (1, 2), (2, 7), (3, 9)),
rules(bit, rule) AS (
    VALUES (0, 'too_short'), (1, 'repeated_phrases'), (2, 'symbols'), (3, 'shouting'),
           (4, 'few_letters'), (5, 'odd_word_length'), (6, 'words_in_repeated_lines'),
           (7, 'repeated_lines'), (8, 'short_lines')
)
SELECT policy_version, rule,
       count(*) FILTER (failures % (1 << bits) = 0) AS kept_documents,
       count(*) FILTER ((failures >> bit) % 2 = 1) AS failing_documents,
       count(*) FILTER (failures % (1 << bits) = 1 << bit) AS regained_documents,
       sum(if(failures % (1 << bits) = 1 << bit, n_words, 0))::BIGINT AS regained_words
FROM ledger, policies JOIN rules ON bit < bits
GROUP BY policy_version, rule
"""
