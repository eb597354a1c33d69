-- uses: crossover_states
SELECT symbol, ts, rule, if(signal = 1, 'up', 'down') AS direction, close, fast_ma, slow_ma
FROM crossover_states
WINDOW series AS (PARTITION BY symbol, rule ORDER BY ts)
QUALIFY signal <> lag(signal) OVER series
    AND fast_ma + slow_ma IS NOT NULL
    AND lag(fast_ma + slow_ma) OVER series IS NOT NULL
