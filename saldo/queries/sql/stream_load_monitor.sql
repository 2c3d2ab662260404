SELECT loaded_at::DATE AS load_date, hour(loaded_at)::INTEGER AS load_hour,
    count(*) AS posting_count,
    count(*) FILTER (oper_date < loaded_at::DATE) AS late_count,
    count(*) FILTER (oper_date < date_trunc('month', loaded_at)) AS prior_month_count,
    min(oper_date) AS oldest_oper_date
FROM ft_posting_f
WHERE loaded_at IS NOT NULL
GROUP BY 1, 2
