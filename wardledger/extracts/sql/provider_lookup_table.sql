-- uses: current_providers
SELECT * FROM current_providers
