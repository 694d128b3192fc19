WITH elements AS (
    SELECT envelope_id, unnest(trades) AS trade, generate_subscripts(trades, 1) AS pos FROM envelopes
),
winners AS (
    SELECT trade.s AS symbol, make_timestamptz(trade.t * 1000) AS trade_timestamp, envelope_id,
           trade.p AS price, trade.v AS volume, to_json(trade.c)::VARCHAR AS trade_conditions
    FROM elements
    WHERE trade.s IS NOT NULL AND trade.p IS NOT NULL AND trade.v IS NOT NULL
      AND trade.t BETWEEN 0 AND 253402300799999
    QUALIFY row_number() OVER (PARTITION BY trade.s, trade.t ORDER BY envelope_id DESC, pos DESC) = 1
)
SELECT * FROM winners ANTI JOIN stored_trades USING (symbol, trade_timestamp)
