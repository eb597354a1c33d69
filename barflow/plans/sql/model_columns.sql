-- uses: feature_table
-- The model inputs, in order, and the label of every bar, complete or not.
SELECT
    symbol, ts,
    return_1d, return_2d, return_5d, return_10d, return_20d, return_cumsum_5d, return_cumsum_10d,
    volume_ratio_5d, volume_ratio_10d, volume_ratio_20d, volume_change,
    volatility_5d, volatility_10d, volatility_20d, high_low_range, atr_14,
    rsi_14, price_to_ma5, price_to_ma20, price_to_ma50, ma5_ma20_cross, ma20_ma50_cross,
    macd, macd_signal, macd_hist, bb_position,
    day_of_week, month, quarter,
    target
FROM feature_table
