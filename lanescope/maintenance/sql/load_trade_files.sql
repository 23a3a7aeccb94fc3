-- uses: delivered_flows
SELECT * FROM delivered_flows WHERE t = 2024
