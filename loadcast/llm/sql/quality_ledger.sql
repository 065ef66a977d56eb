WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
repeated_windows AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS start FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS covered
    FROM repeated_windows, range(8) shifts(shift)
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(list_filter(words, lambda word, place: place > 1 AND word = words[place - 1]))
            AS n_echo_words,
        len(regexp_extract_all(whole, '[A-Za-z]|[^\x00-\x7F]')) AS n_letters,
        len(regexp_extract_all(whole, '[A-Z]')) AS n_capitals,
        len(regexp_extract_all(whole, '!')) AS n_exclamations
    FROM split LEFT JOIN repeats USING (doc_id)
),
ledger AS (
    SELECT
        *,
        (n_words < 20)::BIGINT
            + 2 * (100 * n_repeat_words > 30 * n_words)::INT
            + 4 * (100 * n_symbols > 25 * n_words)::INT
            + 8 * (100 * n_echo_words > 30 * n_words)::INT
            + 16 * (100 * n_capitals > 60 * n_letters)::INT
            + 32 * (100 * n_dup_lines > 30 * n_lines)::INT
            + 64 * (100 * n_letters < 60 * word_chars)::INT
            + 128 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::INT
            + 256 * (100 * n_exclamations > 20 * n_words)::INT
            + 512 * (n_words > 100000)::INT AS failed_rules
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed_rules & 3 != 0 AS base_failed,
    failed_rules & 31 = 0 AND bit_count(failed_rules >> 5) <= 1 AS kept,
    failed_rules,
    2 AS policy_version,
    n_lines, n_echo_words, n_letters, n_capitals, n_exclamations
FROM ledger
