-- The channel and sub-channel of each claim whose scheme is still running.
-- uses: audited_claims, stated_channels
SELECT period, invoice_id, scheme_code, ship_date, distributor_id, branch_id,
       coalesce(upper(channel), line_channel) AS channel, sub_channel
FROM audited_claims LEFT JOIN stated_channels USING (period, invoice_id)
WHERE scheme_end >= run_start
