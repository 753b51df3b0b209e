-- uses: score_request_batch
FROM score_request_batch
