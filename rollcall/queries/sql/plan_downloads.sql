-- uses: expected_documents
SELECT * FROM expected_documents ANTI JOIN landed_files USING (file_path)
