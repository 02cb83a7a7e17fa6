WITH loaded AS (
    SELECT strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m') AS load_month, *
    FROM dated_txs WHERE month IS NOT NULL
), loads AS (
    SELECT load_month, month, count(*) AS added_txs FROM loaded GROUP BY ALL
)
SELECT loads.*, count(*) AS tx_count, coalesce(sum(value), 0) AS total_value,
    CAST(sum(gas_price) AS DOUBLE) / count(gas_price) AS avg_gas_price
FROM loads JOIN loaded ON loaded.month = loads.month AND loaded.load_month <= loads.load_month
GROUP BY ALL
