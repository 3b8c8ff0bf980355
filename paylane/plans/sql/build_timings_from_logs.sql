-- One latency row per payment that completed both stages, in milliseconds.
SELECT payment_id, payment_type, route, database,
       (epoch_us(routing_ended_at) - epoch_us(routing_started_at)) / 1000.0 AS router_ms,
       (epoch_us(routing_ended_at) - epoch_us(routing_flush_started_at)) / 1000.0 AS kafka_ms,
       (epoch_us(storage_ended_at) - epoch_us(storage_started_at)) / 1000.0 AS db_ms,
       (epoch_us(routing_ended_at) - epoch_us(routing_started_at)) / 1000.0
         + (epoch_us(storage_ended_at) - epoch_us(storage_started_at)) / 1000.0 AS total_ms
FROM ({{_stage_pairs}})
