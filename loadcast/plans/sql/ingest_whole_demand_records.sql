SELECT page_id, record_no, field_name, series_id, ts, $number(spelt) AS field_number,
    CASE WHEN kind = 'VARCHAR' AND field_number IS NULL THEN spelt END AS field_text
FROM $demand_records JOIN (
    SELECT page_id, record_no, member.key AS field_name, member.type AS kind,
        member.value ->> '$' AS spelt
    FROM $feed_elements elements, json_each(elements.item) member
    WHERE feed = 'demand'
    QUALIFY member.id = max(member.id) OVER (PARTITION BY page_id, record_no, member.key)
) USING (page_id, record_no)
WHERE kind != 'NULL' AND field_name NOT IN ('SETTLEMENT_DATE', 'SETTLEMENT_PERIOD')
