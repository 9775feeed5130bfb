SELECT * FROM metric_samples
WHERE name = 'container_memory_usage_bytes' AND regexp_full_match(coalesce(labels['container_label_com_docker_compose_service'], ''), 'api-gateway|.*-00')
