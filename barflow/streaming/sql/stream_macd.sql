-- uses: macd_lines
SELECT symbol, ts, macd, macd_signal, macd_hist FROM macd_lines
