SELECT make_timestamp(epoch_us(published_at))::DATE AS published_day, op,
       count(*) AS deliveries, count(DISTINCT update_id) AS messages,
       count(DISTINCT update_id) FILTER (delay > 86400) AS late_messages,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS delay FROM totals_updates)
GROUP BY ALL
