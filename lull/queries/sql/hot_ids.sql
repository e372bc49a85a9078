SELECT id, row_number() OVER (ORDER BY sum(b.total_events) DESC, id)::INTEGER AS id_rank,
    sum(b.total_events)::BIGINT AS total_events,
    sum(b.total_events) / (SELECT count(*) FROM pushed) AS event_share,
    count(*) AS records, max(b.total_events) AS largest_record,
    max(epoch_us(conflation_timestamp) - epoch_us(opened_at)) AS longest_hold_us
FROM arrival_bursts b
GROUP BY id
QUALIFY id_rank <= 20
