-- Passengers of each ride's winning version, with their positions.
WITH winners AS (
    SELECT record_hash, passengers
    FROM ride_updates
    QUALIFY row_number() OVER (PARTITION BY record_hash ORDER BY
        updated_at DESC, batch_id DESC, payment_status ASC NULLS LAST, COALESCE(len(passengers), 0),
        list_transform(passengers, lambda p: struct_pack(a := p.name IS NULL, b := COALESCE(p.name, ''),
                                                    c := p.rating IS NULL, d := COALESCE(p.rating, 0)))) = 1
)
SELECT record_hash, CAST(i - 1 AS BIGINT) AS _list_idx, passengers[i].name AS name, passengers[i].rating AS rating
FROM winners, LATERAL (SELECT unnest(generate_series(1, len(passengers))) AS i)
