WITH
-- include open_close
done AS (SELECT 1)
SELECT * FROM open_close
