-- uses: lines
SELECT * FROM lines WHERE is_return = 0
