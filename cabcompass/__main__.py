from cabcompass.cli import main

main()
